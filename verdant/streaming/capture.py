"""Capturing a line stream into a table, each line stamped with its arrival.

Every incoming line is kept exactly as received, blank and repeated lines
included, with ``received_at``: the time the job took it in (the start of
its micro-batch, so it never decreases in arrival order). The table is
Spark's Parquet file sink, which writes each micro-batch exactly once, so a
restarted capture adds every line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.session import run_folder
from verdant.sources.streams import OrderedReplay
from verdant.sources.tables import read_table
from verdant.streaming.runner import run_available


def stamped(lines: DataFrame) -> DataFrame:
    """``value`` and its ``received_at`` time."""
    return lines.select("value", F.current_timestamp().alias("received_at"))


def capture(spark: SparkSession, lines: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append the stream's lines to the Parquet table ``table``; return the table."""
    run_available(stamped(lines).writeStream.format("parquet").outputMode("append")
                  .option("path", table).option("checkpointLocation", checkpoint))
    return spark.read.parquet(table)


def text_lines_capture_job(spark: SparkSession, folder: str, step: int = 10_000_000) -> DataFrame:
    """Capture the table's lines, replayed in the order of ``line_id`` as the incoming line stream.

    A line socket (:func:`verdant.sources.streams.socket_lines`) is the live
    feed; here the table's ``value`` column is streamed in its place, ``step`` ids at a time.
    """
    root = run_folder(spark, "text_lines_capture")
    replay = OrderedReplay(read_table(spark, folder, "text_lines"), f"{root}/feed", "line_id", step)
    lines = stamped(replay.stream())
    replay.play(lines.writeStream.format("parquet").outputMode("append")
                .option("path", f"{root}/table").option("checkpointLocation", f"{root}/checkpoint"))
    return spark.read.schema(lines.schema).parquet(f"{root}/table")
