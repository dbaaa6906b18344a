"""Landed tree CSV lines as JSON records for a target stream.

One stream reads the lines and feeds two places after every micro-batch: records go to
the target, and lines that are no record (blank, or without exactly 14 fields) go to a
quarantine table. A failed micro-batch runs again as a whole, so every record reaches
the target at least once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.session import run_folder
from verdant.sources import landed_csv as lc
from verdant.sources.tables import TREE_COLUMNS, read_table_stream
from verdant.streaming.relay import constant_key, write_to_target
from verdant.streaming.runner import batch_writer, run_available


def member_name(column: str) -> str:
    """The JSON name of a column: ``species_desc`` is ``speciesDesc``."""
    first, *others = column.split("_")
    return first + "".join(word.capitalize() for word in others)


def tree_records(lines: DataFrame) -> DataFrame:
    """Every landed tree line with its JSON ``record``, or null and the ``fault`` that it has.

    Field texts are unchanged; Spark's JSON text has no blanks between tokens and escapes
    only quotes, backslashes and control characters.
    """
    landed = lc.annotate_lines(lines.where(F.col("file_name").startswith(lc.TREES.prefix)), [lc.TREES])
    fields = [lc.unquote(lc.field_at(F.col("raw_fields"), i)).alias(member_name(c)) for i, c in enumerate(TREE_COLUMNS)]
    return landed.select("file_name", "line_no", "line", "fault", F.when(F.col("fault").isNull(), F.to_json(F.struct(*fields)))
                         .alias("record"))


def stream_records(lines: DataFrame, deliver: Callable[[DataFrame, int], None], quarantine: str, checkpoint: str) -> None:
    """Send the records of a stream of landed lines to ``deliver`` and the other lines to ``quarantine``."""
    set_aside = batch_writer(quarantine)

    def both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        deliver(batch.where("record is not null").select("file_name", "line_no", "record"), batch_id)
        set_aside(batch.where("record is null").select("file_name", "line_no", "line", "fault"), batch_id)
        batch.unpersist()

    run_available(tree_records(lines).writeStream.foreachBatch(both).option("checkpointLocation", checkpoint))


def to_target(spark: SparkSession, target: dict) -> Callable[[DataFrame, int], None]:
    """A ``deliver`` function for a target of the relay's settings."""
    send = write_to_target(spark, target)
    return lambda records, batch_id: send(
        records.select(constant_key().alias("partition_key"), F.encode("record", "utf-8").alias("data")), batch_id)


def tree_lines_to_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all landed tree lines of ``folder``, as they reached a folder target."""
    root = run_folder(spark, "tree_lines_to_json")
    stream_records(read_table_stream(spark, folder, "csv_files"), batch_writer(f"{root}/records"),
                   f"{root}/quarantine", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/records").select("file_name", "line_no", "record")
