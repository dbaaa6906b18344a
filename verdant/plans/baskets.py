"""Products that customers order on the same day.

Rare products are left out before any pairs are made: a pair cannot be in more baskets
than either of its products. What remains is at most the mean size of a basket divided
by the least share, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.session import run_folder
from verdant.sources.tables import read_table, stored


def baskets(orders: DataFrame) -> DataFrame:
    """The different products of each customer and day; lines without customer or a full date have none."""
    dated = F.col("order_date").rlike(r"\A[0-9]{4}(/[0-9]{2}/|-[0-9]{2}-)[0-9]{2}\z")
    return (orders.where(dated & F.col("customer").isNotNull())
            .select("customer", F.replace("order_date", F.lit("/"), F.lit("-")).alias("day"), "product").distinct())


def products_bought_together(ordered: DataFrame, least_share: float = 0.001) -> DataFrame:
    """Pairs of products that share at least ``least_share`` of all ``baskets``, in both directions.

    ``confidence`` is the share of the product's baskets that hold the other one too;
    ``lift`` says how many times more that is than in all baskets.
    """
    total = ordered.select("customer", "day").distinct().select(F.count(F.lit(1))).scalar()
    often = (ordered.groupBy("product").agg(F.count(F.lit(1)).alias("n")).withColumn("total", total)
             .where(F.col("n") / F.col("total") >= least_share))
    held = ordered.join(often, "product")
    others = held.select("customer", "day", F.col("product").alias("other_product"), F.col("n").alias("other_n"))
    pairs = (held.join(others, ["customer", "day"]).where("product < other_product")
             .groupBy("product", "other_product", "n", "other_n", "total").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") / F.col("total") >= least_share))
    lift = F.col("baskets") * F.col("total") / (F.col("n") * F.col("other_n").cast("double"))
    way = lambda product, other, n: F.struct(F.col(product).alias("product"), F.col(other).alias("other_product"), "baskets",
                                             (F.col("baskets") / F.col(n)).alias("confidence"), lift.alias("lift"))
    return pairs.select(F.inline(F.array(way("product", "other_product", "n"), way("other_product", "product", "other_n"))))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """``products_bought_together`` over the orders of ``folder``."""
    ordered = stored(baskets(read_table(spark, folder, "sales_orders")), run_folder(spark, "baskets"))
    return products_bought_together(ordered)


# The same result stated in SQL over the table, used to check the job
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT customer, replace(order_date, '/', '-') AS day, product FROM sales_orders
  WHERE customer IS NOT NULL AND regexp_full_match(order_date, '[0-9]{4}(/[0-9]{2}/|-[0-9]{2}-)[0-9]{2}')),
total AS (SELECT COUNT(*) AS total FROM (SELECT DISTINCT customer, day FROM b)),
single AS (SELECT product, COUNT(*) AS n FROM b GROUP BY product),
pairs AS (
  SELECT x.product, y.product AS other_product, COUNT(*) AS baskets
  FROM b x JOIN b y ON x.customer = y.customer AND x.day = y.day AND x.product <> y.product GROUP BY 1, 2)
SELECT p.product, other_product, baskets, baskets / s.n AS confidence, (baskets / s.n) / (o.n / total) AS lift
FROM pairs p JOIN single s ON s.product = p.product JOIN single o ON o.product = other_product, total
WHERE baskets / total >= 0.001
"""
