"""Sales jobs: checked against SQL on the shared tables and on small built rows."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from verdant.plans import sales

CASES = [
    ("vendor_quantities", sales.vendor_quantities_job, sales.VENDOR_QUANTITIES_SQL),
    ("order_vendor_lines", sales.order_vendor_lines_job, sales.ORDER_VENDOR_LINES_SQL),
    ("vendor_totals", sales.vendor_totals_job, sales.VENDOR_TOTALS_SQL),
    ("customer_quantities", sales.customer_quantities_job, sales.CUSTOMER_QUANTITIES_SQL),
    ("unmatched_order_products", sales.unmatched_order_products_job, sales.UNMATCHED_ORDER_PRODUCTS_SQL),
    ("top_customer_per_vendor", sales.top_customer_per_vendor_job, sales.TOP_CUSTOMER_PER_VENDOR_SQL),
    ("order_resends", sales.order_resends_job, sales.ORDER_RESENDS_SQL),
    ("order_date_formats", sales.order_date_formats_job, sales.ORDER_DATE_FORMATS_SQL),
    ("unmatched_product_near_matches", sales.unmatched_product_near_matches_job,
     sales.UNMATCHED_PRODUCT_NEAR_MATCHES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert assert_matches_sql(job(spark, path), sql, path) > 0


def _orders(spark):
    # Order rows made up for the test: an id and a sum beyond 16 bits, a key
    # differing in case, a product with two vendors, null customer/quantity.
    rows = [
        (1, "North", "Pen", "2024/01/02", 30000, 1.5, "Bulk:Rush"),
        (2, "North", "Ink", "2024/01/03", 30000, 2.5, ""),
        (3, "South", "pen", "2024/01/04", 7, 1.5, "Rush"),
        (40000, "South", "Pad", "2024/01/05", 2, 4.0, None),
        (5, None, "Pad", "2024/01/05", 3, 4.0, None),
        (6, "East", "Pen ", "2024/01/05", None, 4.0, None),
        (7, "East", "Ink", "2024/01/05", None, 4.0, None),
    ]
    return spark.createDataFrame(rows, "order_id bigint, customer string, product string, "
                                       "order_date string, quantity int, rate float, tags string")


def _vendors(spark):
    # vendor rows made up for the test, with a vendor that has no orders
    rows = [("Pen", "Quill"), ("Ink", "Quill"), ("Pad", "Leaf"), ("Pad", "Reed"), ("Clip", "Wire")]
    return spark.createDataFrame(rows, "product string, vendor string")


def test_vendor_quantities_edges(spark):
    got = {tuple(r) for r in sales.vendor_quantities(_orders(spark), _vendors(spark)).collect()}
    assert got == {("North", "Quill", 60000), ("South", "Leaf", 2), ("South", "Reed", 2),
                   (None, "Leaf", 3), (None, "Reed", 3), ("East", "Quill", None)}


def test_vendor_totals_add_up(spark):
    orders, vendors = _orders(spark), _vendors(spark)
    per_vendor = sum(r.total_quantity or 0 for r in sales.vendor_totals(orders, vendors).collect())
    per_pair = sum(r.total_quantity or 0 for r in sales.vendor_quantities(orders, vendors).collect())
    assert per_vendor == per_pair == 60010


def test_unmatched_keeps_case_and_blank_variants(spark):
    got = {tuple(r) for r in sales.unmatched_order_products(_orders(spark), _vendors(spark)).collect()}
    assert got == {("pen", 1, 7), ("Pen ", 1, None)}


def test_top_customer_ties_go_to_first_name(spark):
    orders = spark.createDataFrame(
        [(1, "Zed", "Pen", "d", 5, 1.0, None), (2, "Amy", "Pen", "d", 5, 1.0, None),
         (3, None, "Pen", "d", 50, 1.0, None), (4, "Bob", "Ink", "d", None, 1.0, None)],
        "order_id bigint, customer string, product string, order_date string, "
        "quantity int, rate float, tags string")
    got = {tuple(r) for r in sales.top_customer_per_vendor(orders, _vendors(spark)).collect()}
    assert got == {("Quill", "Amy", 5)}


def test_vendor_quantity_lines_format(spark, scratch):
    lines = {r.line for r in sales.vendor_quantity_lines(_orders(spark), _vendors(spark)).collect()}
    assert "(North,Quill,60000)" in lines and "(null,Leaf,3)" in lines and "(East,Quill,null)" in lines


def test_plan_has_no_cartesian_or_python(spark, sf001):
    plan = sales.vendor_quantities_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_near_matches_on_edge_rows(spark):
    got = {tuple(r) for r in sales.unmatched_product_near_matches(_orders(spark), _vendors(spark)).collect()}
    assert got == {("pen", "Pen", 1), ("Pen ", "Pen", 1)}
    formats = {r.date_format: r.order_lines for r in sales.order_date_formats(_orders(spark)).collect()}
    assert formats == {"yyyy/MM/dd": 7}
