"""CSV files in a folder: round trips, strict rejection, split-safe line numbers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from verdant.plans import sales, scores, trees
from verdant.sources import landed_csv as lc
from verdant.sources.csv_folder import (VENDORS, RejectedFiles, numbered_lines, read_csv_strict,
                                        write_csv)
from verdant.sources.tables import TREE_COLUMNS, read_table


def test_line_numbers_across_splits(spark, scratch):
    path = os.path.join(scratch, "big")
    os.makedirs(path)
    for name, n in [("a.csv", 30000), ("b.csv", 7)]:
        with open(os.path.join(path, name), "w") as fh:
            for i in range(1, n + 1):
                fh.write(f"{name},{i}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = numbered_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 4
        bad = lines.where(F.split("line", ",")[1].cast("bigint") != F.col("line_no")).count()
        assert bad == 0 and lines.count() == 30007
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_scores_round_trip_and_analysis(spark, sf001, scratch):
    rows = read_table(spark, sf001, "student_scores").dropna()
    data = os.path.join(scratch, "data")
    write_csv(rows.coalesce(3), f"{data}/student_scores.csv",
              header=["Student", "Subject", "Class Score", "Test Score"])
    back = read_csv_strict(spark, f"{data}/student_scores.csv", lc.SCORES)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    run = scores.student_analysis_from_csv(spark, data, os.path.join(scratch, "out"))
    assert sorted(map(tuple, run.top_scorers.collect())) == \
        sorted(map(tuple, scores.top_student_per_subject(rows).collect()))


def test_null_score_fails_strict_read(spark, sf001, scratch):
    rows = read_table(spark, sf001, "student_scores")
    assert rows.where(F.col("class_score").isNull()).count() > 0
    write_csv(rows.coalesce(1), f"{scratch}/s.csv")
    with pytest.raises(RejectedFiles):
        read_csv_strict(spark, f"{scratch}/s.csv", lc.SCORES)


def test_empty_numbers_read_as_null_where_allowed(spark, sf001, scratch):
    rows = read_table(spark, sf001, "sales_orders")
    assert rows.where("rate is null").count() > 0
    write_csv(rows, f"{scratch}/sales_orders.csv")
    vendors = read_table(spark, sf001, "product_vendors")
    write_csv(vendors, f"{scratch}/product_vendor.csv")
    got = sales.vendor_quantities_from_csv_folder(spark, scratch, empty_numbers=True)
    exp = sales.vendor_quantities(rows.fillna("", subset=["customer"]), vendors)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, exp.collect()), key=repr)


def test_orders_and_vendors_folder(spark, sf001, scratch):
    orders = read_table(spark, sf001, "sales_orders").dropna(subset=["order_id", "quantity", "rate"])
    vendors = read_table(spark, sf001, "product_vendors")
    write_csv(orders.coalesce(2), f"{scratch}/sales_orders.csv",
              header=["ID", "Customer", "Product", "Date", "Quantity", "Rate", "Tags"])
    write_csv(vendors.coalesce(1), f"{scratch}/product_vendor.csv", header=["Product", "Vendor"])
    got = sales.vendor_quantities_from_csv_folder(spark, scratch)
    # text columns come back as empty strings where the table had nulls
    exp = sales.vendor_quantities(orders.fillna("", subset=["customer", "tags"]), vendors)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


def test_trees_folder_keeps_header_like_rows(spark, sf001, scratch):
    t = read_table(spark, sf001, "trees")
    out = f"{scratch}/trees"
    write_csv(t.coalesce(2), out, with_header=False)
    inv = trees.tree_inventory_from_csv_folder(spark, out)
    assert inv.count.first().row_count == t.count()
    assert sorted(map(tuple, inv.listing.collect())) == sorted(map(tuple, trees.tree_listing(t).collect()))


@pytest.mark.parametrize("bad", ["40000,a", ",a", "1", "1,a,z"])
def test_each_malformed_row_fails_even_when_only_counting(spark, scratch, bad):
    kind = lc.CsvKind("pairs", ["i", "t"], {"i": "smallint"})
    path = os.path.join(scratch, "pairs.csv")
    with open(path, "w") as fh:
        fh.write("i,t\n7,ok\n" + bad + "\n8,fine\n")
    with pytest.raises(RejectedFiles, match="line 3"):
        read_csv_strict(spark, path, kind).count()
    good = os.path.join(scratch, "good.csv")
    with open(good, "w") as fh:
        fh.write("i,t\n7,ok\n8,fine\n")
    assert read_csv_strict(spark, good, kind).select("t").count() == 2
