"""Sales jobs: order lines joined to the vendors of their products.

The shop's order export (``sales_orders``) names a product; ``product_vendors``
says which vendor sells it. Product names are compared exactly, so a name in
another case or with a trailing blank matches nothing. Orders are never
deduplicated: repeats and corrected re-sends all count, and a product with two
vendor rows contributes to both.

Plan shape: the vendor table is small next to the orders, so Spark broadcasts
it when its measured size allows (see ``operators.joins``); the join and the
partial aggregation then run in the same map stage, and only one row per
group and task crosses the single shuffle. A customer holding a tenth of all
rows is collapsed map-side by that partial aggregation.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.render import tuple_line
from verdant.operators.grouping import id_versions, percentile_per_group, top_per_group
from verdant.operators.joins import exact_join, unmatched
from verdant.session import run_folder
from verdant.sources.lines import with_text_folder
from verdant.sources.tables import SALES_ORDERS, read_table, stored


def order_vendor_lines(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Every order line paired with each vendor row of its product."""
    return (exact_join(orders.select("customer", "product", "quantity"),
                       vendors.select("product", "vendor"), "product")
            .select("customer", "product", "vendor", "quantity"))


def vendor_quantities(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Items each customer bought from each vendor (64-bit sums)."""
    return (order_vendor_lines(orders, vendors)
            .groupBy("customer", "vendor")
            .agg(F.sum(F.col("quantity").cast("bigint")).alias("total_quantity")))


def vendor_totals(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Items sold and joined order lines per vendor."""
    return (order_vendor_lines(orders, vendors)
            .groupBy("vendor")
            .agg(F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
                 F.count(F.lit(1)).alias("order_lines")))


def customer_quantities(orders: DataFrame) -> DataFrame:
    """Quantity and order lines per customer, no vendor join."""
    return (orders.groupBy("customer")
            .agg(F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
                 F.count(F.lit(1)).alias("order_lines")))


def unmatched_order_products(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Ordered product names with no vendor row, and what was ordered under them."""
    return (unmatched(orders.select("product", "quantity"), vendors, "product")
            .groupBy("product")
            .agg(F.count(F.lit(1)).alias("order_lines"),
                 F.sum(F.col("quantity").cast("bigint")).alias("total_quantity")))


def top_customer_per_vendor(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """The customer with the largest total per vendor; ties to the first name."""
    totals = (vendor_quantities(orders, vendors)
              .where(F.col("customer").isNotNull() & F.col("total_quantity").isNotNull()))
    return (top_per_group(totals, ["vendor"],
                          [F.col("total_quantity").desc(), F.col("customer").asc()])
            .select("vendor", "customer", "total_quantity"))


def order_resends(orders: DataFrame) -> DataFrame:
    """Order ids sent more than once; ``versions`` tells repeats from changes."""
    return id_versions(orders, "order_id", SALES_ORDERS.fieldNames())


def vendor_quantity_lines(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Customer-vendor totals as ``(customer,vendor,total)`` lines."""
    return vendor_quantities(orders, vendors).select(
        tuple_line(F.col("customer"), F.col("vendor"), F.col("total_quantity")).alias("line"))


def order_date_formats(orders: DataFrame) -> DataFrame:
    """Order lines per shape of ``order_date``, to watch the export's date format.

    Shapes: ``yyyy/MM/dd`` (the export's format), ``yyyy-MM-dd``, ``empty``,
    ``null`` and ``other``; only the shape is checked, not the calendar.
    """
    d = F.col("order_date")
    shape = (F.when(d.isNull(), F.lit("null"))
             .when(d == "", F.lit("empty"))
             .when(d.rlike(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), F.lit("yyyy/MM/dd"))
             .when(d.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit("yyyy-MM-dd"))
             .otherwise(F.lit("other")))
    return (orders.select(shape.alias("date_format"))
            .groupBy("date_format").agg(F.count(F.lit(1)).alias("order_lines")))


def unmatched_product_near_matches(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Unmatched ordered product names that equal a vendor product up to case and outer blanks.

    One row per (ordered name, vendor product name) pair, with the order
    lines under the ordered name. Both sides are folded (spaces trimmed,
    lower-cased) and joined on the folded name; the vendor side is distinct
    product names, so the join multiplies nothing but real candidates.
    """
    missing = (unmatched(orders.select("product"), vendors, "product")
               .groupBy("product").agg(F.count(F.lit(1)).alias("order_lines"))
               .withColumn("_folded", F.lower(F.trim(F.col("product")))))
    names = (vendors.select(F.col("product").alias("vendor_product")).distinct()
             .withColumn("_folded", F.lower(F.trim(F.col("vendor_product")))))
    return (missing.join(names, "_folded")
            .select("product", "vendor_product", "order_lines"))


def order_month(date: Column) -> Column:
    """``yyyy-MM`` of a date written ``yyyy/MM/dd`` or ``yyyy-MM-dd``; null for any other text."""
    day = r"\A[0-9]{4}([/-])(0[1-9]|1[0-2])\1(0[1-9]|[12][0-9]|3[01])\z"
    return F.when(date.rlike(day), F.concat_ws("-", date.substr(1, 4), date.substr(6, 2)))


def vendor_monthly_sales(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Sales value per vendor and month, with the order lines that have no quantity or rate.

    Lines without a readable date form a month of their own, null.
    """
    lines = exact_join(orders.select("product", "order_date", "quantity", "rate"),
                       vendors.select("product", "vendor"), "product")
    value = F.col("quantity") * F.col("rate").cast("double")
    return (lines.groupBy("vendor", order_month(F.col("order_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("order_lines"), F.sum(value).alias("sales_value"),
                 F.count_if(value.isNull()).alias("unpriced_lines")))


# Jobs over a data folder ---------------------------------------------------

def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_orders")


def _vendors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_vendors")


def unusual_order_quantities(orders: DataFrame, spreads: int = 3) -> DataFrame:
    """Order lines whose quantity is far outside what is usual for their product.

    A quarter of a product's lines are at most ``usual_low``, three quarters at most
    ``usual_high``. A line is unusual if it lies more than ``spreads`` times the difference
    of the two outside them. Lines without a quantity do not count.
    """
    usual = None
    for name, percent in (("usual_low", 25), ("usual_high", 75)):
        bound = percentile_per_group(orders, "product", "quantity", percent).withColumnRenamed("quantity", name)
        usual = bound if usual is None else usual.join(bound, "product")
    low, high, quantity = (F.col(c).cast("long") for c in ("usual_low", "usual_high", "quantity"))
    far = spreads * (high - low)
    return (orders.where("quantity is not null").join(usual, "product").where((quantity > high + far) | (quantity < low - far))
            .select("order_id", "customer", "product", "order_date", "quantity", "usual_low", "usual_high"))


def sales_orders_typed(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """The order export with real dates, lists of tags and product names as the vendor table has them.

    Rows that are equal in all columns give one row. A product that the vendor table does
    not have is replaced by the only one there that equals it without outer spaces and
    regardless of case.
    """
    known = vendors.select("product").distinct()
    plain = F.lower(F.trim("product"))
    only = (known.groupBy(plain.alias("_plain")).agg(F.count(F.lit(1)).alias("_n"), F.min("product").alias("_only"))
            .where("_n = 1").select("_plain", "_only"))
    rows = (orders.distinct().join(known.withColumn("_known", F.lit(True)), "product", "left")
            .withColumn("_plain", plain).join(only, "_plain", "left"))
    day = F.when(F.col("order_date").rlike(r"\A[0-9]{4}(/[0-9]{2}/|-[0-9]{2}-)[0-9]{2}\z"),
                 F.replace("order_date", F.lit("/"), F.lit("-")).try_cast("date"))
    tags = F.filter(F.transform(F.split("tags", ":"), lambda tag: F.trim(tag)), lambda tag: tag != "")
    return rows.select(
        "order_id", "customer", F.when(F.col("_known"), F.col("product")).otherwise(F.coalesce("_only", "product")).alias("product"),
        (F.col("_known").isNotNull() | F.col("_only").isNotNull()).alias("has_vendor"), day.alias("order_date"),
        "quantity", "rate", tags.alias("tags"))


def unusual_order_quantities_job(spark: SparkSession, folder: str) -> DataFrame:
    """``unusual_order_quantities`` over the orders of ``folder``."""
    return unusual_order_quantities(read_table(spark, folder, "sales_orders"))


def sales_orders_typed_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the typed orders of ``folder`` as a table; returns the table."""
    typed = sales_orders_typed(read_table(spark, folder, "sales_orders"), read_table(spark, folder, "product_vendors"))
    return stored(typed, out or run_folder(spark, "sales_orders_typed"))


def vendor_quantities_job(spark: SparkSession, folder: str) -> DataFrame:
    """``vendor_quantities`` over the order and vendor tables of ``folder``."""
    return vendor_quantities(_orders(spark, folder), _vendors(spark, folder))


def order_vendor_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """``order_vendor_lines`` over the tables of ``folder``."""
    return order_vendor_lines(_orders(spark, folder), _vendors(spark, folder))


def vendor_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """``vendor_totals`` over the tables of ``folder``."""
    return vendor_totals(_orders(spark, folder), _vendors(spark, folder))


def customer_quantities_job(spark: SparkSession, folder: str) -> DataFrame:
    """``customer_quantities`` over the orders of ``folder``."""
    return customer_quantities(_orders(spark, folder))


def unmatched_order_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """``unmatched_order_products`` over the tables of ``folder``."""
    return unmatched_order_products(_orders(spark, folder), _vendors(spark, folder))


def top_customer_per_vendor_job(spark: SparkSession, folder: str) -> DataFrame:
    """``top_customer_per_vendor`` over the tables of ``folder``."""
    return top_customer_per_vendor(_orders(spark, folder), _vendors(spark, folder))


def order_resends_job(spark: SparkSession, folder: str) -> DataFrame:
    """``order_resends`` over the orders of ``folder``."""
    return order_resends(_orders(spark, folder))


def vendor_monthly_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """``vendor_monthly_sales`` over the tables of ``folder``."""
    return vendor_monthly_sales(_orders(spark, folder), _vendors(spark, folder))


def order_date_formats_job(spark: SparkSession, folder: str) -> DataFrame:
    """``order_date_formats`` over the orders of ``folder``."""
    return order_date_formats(_orders(spark, folder))


def unmatched_product_near_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """``unmatched_product_near_matches`` over the tables of ``folder``."""
    return unmatched_product_near_matches(_orders(spark, folder), _vendors(spark, folder))


def vendor_quantity_lines_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the customer-vendor lines to a text folder and return them.

    ``out`` defaults to a new folder under the session's checkpoint root.
    """
    return with_text_folder(vendor_quantity_lines(_orders(spark, folder), _vendors(spark, folder)),
                            "vendor_quantity_lines", out)


# The same results stated in SQL over the tables, used to check the jobs ----

VENDOR_QUANTITIES_SQL = """
SELECT o.customer, v.vendor, CAST(SUM(o.quantity) AS BIGINT) AS total_quantity
FROM sales_orders o JOIN product_vendors v ON o.product = v.product
GROUP BY o.customer, v.vendor
"""

ORDER_VENDOR_LINES_SQL = """
SELECT o.customer, o.product, v.vendor, o.quantity
FROM sales_orders o JOIN product_vendors v ON o.product = v.product
"""

VENDOR_TOTALS_SQL = """
SELECT v.vendor, CAST(SUM(o.quantity) AS BIGINT) AS total_quantity, COUNT(*) AS order_lines
FROM sales_orders o JOIN product_vendors v ON o.product = v.product
GROUP BY v.vendor
"""

CUSTOMER_QUANTITIES_SQL = """
SELECT customer, CAST(SUM(quantity) AS BIGINT) AS total_quantity, COUNT(*) AS order_lines
FROM sales_orders GROUP BY customer
"""

UNMATCHED_ORDER_PRODUCTS_SQL = """
SELECT product, COUNT(*) AS order_lines, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM sales_orders o
WHERE NOT EXISTS (SELECT 1 FROM product_vendors v WHERE v.product = o.product)
GROUP BY product
"""

TOP_CUSTOMER_PER_VENDOR_SQL = """
WITH totals AS (
  SELECT o.customer, v.vendor, CAST(SUM(o.quantity) AS BIGINT) AS total_quantity
  FROM sales_orders o JOIN product_vendors v ON o.product = v.product
  GROUP BY o.customer, v.vendor
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY vendor
           ORDER BY total_quantity DESC, customer COLLATE "binary" ASC) AS place
  FROM totals WHERE customer IS NOT NULL AND total_quantity IS NOT NULL
)
SELECT vendor, customer, total_quantity FROM ranked WHERE place = 1
"""

VENDOR_MONTHLY_SALES_SQL = """
SELECT v.vendor,
       CASE WHEN regexp_full_match(o.order_date, '[0-9]{4}(/(0[1-9]|1[0-2])/|-(0[1-9]|1[0-2])-)(0[1-9]|[12][0-9]|3[01])')
            THEN o.order_date[1:4] || '-' || o.order_date[6:7] END AS month,
       COUNT(*) AS order_lines, SUM(o.quantity * CAST(o.rate AS DOUBLE)) AS sales_value,
       COUNT(*) FILTER (WHERE o.quantity IS NULL OR o.rate IS NULL) AS unpriced_lines
FROM sales_orders o JOIN product_vendors v ON o.product = v.product
GROUP BY 1, 2
"""

ORDER_RESENDS_SQL = """
WITH per_content AS (
  SELECT order_id, COUNT(*) AS n
  FROM sales_orders
  GROUP BY order_id, customer, product, order_date, quantity, rate, tags
)
SELECT order_id, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS versions
FROM per_content GROUP BY order_id HAVING SUM(n) >= 2
"""

VENDOR_QUANTITY_LINES_SQL = """
SELECT '(' || COALESCE(customer, 'null') || ',' || COALESCE(vendor, 'null') || ','
       || COALESCE(CAST(total_quantity AS VARCHAR), 'null') || ')' AS line
FROM (
  SELECT o.customer, v.vendor, CAST(SUM(o.quantity) AS BIGINT) AS total_quantity
  FROM sales_orders o JOIN product_vendors v ON o.product = v.product
  GROUP BY o.customer, v.vendor
)
"""


def vendor_quantities_from_csv_folder(spark: SparkSession, data_folder: str,
                                      orders_file: str = "sales_orders.csv",
                                      vendors_file: str = "product_vendor.csv",
                                      empty_numbers: bool = False) -> DataFrame:
    """Customer-vendor totals over the order and vendor CSV files of a data folder.

    Both files are read strictly by position with their fixed types (header
    skipped); a file with a bad line fails the job. With ``empty_numbers`` an
    empty number reads as null and is no fault.
    """
    from verdant.sources import landed_csv as lc
    from verdant.sources.csv_folder import VENDORS, read_csv_strict
    orders = read_csv_strict(spark, f"{data_folder}/{orders_file}", replace(lc.ORDERS, empty_numbers=empty_numbers))
    vendors = read_csv_strict(spark, f"{data_folder}/{vendors_file}", VENDORS)
    return vendor_quantities(orders, vendors)

ORDER_DATE_FORMATS_SQL = """
SELECT CASE WHEN order_date IS NULL THEN 'null'
            WHEN order_date = '' THEN 'empty'
            WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN 'yyyy/MM/dd'
            WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'yyyy-MM-dd'
            ELSE 'other' END AS date_format,
       COUNT(*) AS order_lines
FROM sales_orders GROUP BY 1
"""

UNMATCHED_PRODUCT_NEAR_MATCHES_SQL = """
WITH missing AS (
  SELECT product, COUNT(*) AS order_lines FROM sales_orders o
  WHERE NOT EXISTS (SELECT 1 FROM product_vendors v WHERE v.product = o.product)
  GROUP BY product
), names AS (SELECT DISTINCT product AS vendor_product FROM product_vendors)
SELECT m.product, n.vendor_product, m.order_lines
FROM missing m JOIN names n ON lower(trim(m.product, ' ')) = lower(trim(n.vendor_product, ' '))
"""

UNUSUAL_ORDER_QUANTITIES_SQL = """
WITH usual AS (
  SELECT product, quantile_disc(quantity, 0.25) AS usual_low, quantile_disc(quantity, 0.75) AS usual_high
  FROM sales_orders WHERE quantity IS NOT NULL GROUP BY product)
SELECT order_id, customer, product, order_date, quantity, usual_low, usual_high
FROM sales_orders JOIN usual USING (product)
WHERE quantity::BIGINT > usual_high + 3 * (usual_high::BIGINT - usual_low)
   OR quantity::BIGINT < usual_low - 3 * (usual_high::BIGINT - usual_low)
"""

SALES_ORDERS_TYPED_SQL = """
WITH known AS (SELECT DISTINCT product FROM product_vendors),
single AS (SELECT lower(trim(product, ' ')) AS plain, MIN(product) AS name FROM known GROUP BY 1 HAVING COUNT(*) = 1)
SELECT order_id, customer, CASE WHEN k.product IS NULL THEN COALESCE(o.name, s.product) ELSE s.product END AS product,
       k.product IS NOT NULL OR o.name IS NOT NULL AS has_vendor,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}(/[0-9]{2}/|-[0-9]{2}-)[0-9]{2}')
            THEN TRY_CAST(replace(order_date, '/', '-') AS DATE) END AS order_date,
       quantity, rate, list_filter(list_transform(string_split(tags, ':'), lambda t: trim(t, ' ')), lambda t: t <> '') AS tags
FROM (SELECT DISTINCT * FROM sales_orders) s
LEFT JOIN known k ON k.product = s.product
LEFT JOIN single o ON o.plain = lower(trim(s.product, ' '))
"""
