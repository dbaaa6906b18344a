"""Running totals kept up to date while rows arrive as a stream.

Each job is a streaming aggregation without a time window, run in update
mode: after every micro-batch the changed groups go to a table that keeps the
newest row of each group (:class:`verdant.streaming.runner.KeyedTable`). State
lives in the checkpoint, so a restart continues the totals without counting any
row twice. The aggregates are the batch jobs' own, so the final result equals
the batch result on the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.plans import sales, scores, trees
from verdant.session import run_folder
from verdant.sources.tables import read_table, read_table_stream
from verdant.streaming.runner import KeyedTable, run_available


def run_running_total(spark: SparkSession, totals: DataFrame, keys: list[str],
                      folder: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate in update mode into ``folder``; return current values."""
    table = KeyedTable(spark, folder, keys)
    run_available(totals.writeStream.outputMode("update").foreachBatch(table.write)
                  .option("checkpointLocation", checkpoint))
    return table.current()


def _run(spark: SparkSession, job: str, totals: DataFrame, keys: list[str]) -> DataFrame:
    root = run_folder(spark, job)
    return run_running_total(spark, totals, keys, f"{root}/totals", f"{root}/checkpoint")


def streaming_vendor_quantities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-vendor item totals over order lines streamed from the table.

    Orders are a stream; vendors a static lookup joined to each micro-batch.
    """
    orders = read_table_stream(spark, folder, "sales_orders")
    vendors = read_table(spark, folder, "product_vendors")
    return _run(spark, "streaming_vendor_quantities",
                sales.vendor_quantities(orders, vendors), ["customer", "vendor"])


def streaming_student_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's mean total score over score rows streamed from the table."""
    rows = read_table_stream(spark, folder, "student_scores")
    return _run(spark, "streaming_student_averages", scores.student_averages(rows), ["student"])


def streaming_tree_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The running count of tree survey rows streamed from the table."""
    rows = read_table_stream(spark, folder, "trees")
    return _run(spark, "streaming_tree_count", trees.row_count(rows), [])
