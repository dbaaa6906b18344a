"""Readers for the project's Parquet tables, batch and streaming.

Schemas are fixed here rather than inferred: a job binds its input by name
and type, and a stream source needs the schema up front anyway.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("rate", T.FloatType()),
    T.StructField("tags", T.StringType()),
])

PRODUCT_VENDORS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("vendor", T.StringType()),
])

STUDENT_SCORES = T.StructType([
    T.StructField("student", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("class_score", T.FloatType()),
    T.StructField("test_score", T.FloatType()),
])

# The street-tree survey: 14 text columns in file order.
TREE_COLUMNS = [
    "tree_id", "address", "town", "species", "species_desc", "common_name",
    "age_desc", "height", "spread", "trunk", "actual_trunk", "condition",
    "lat", "long",
]
TREES = T.StructType([T.StructField(c, T.StringType()) for c in TREE_COLUMNS])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The column layout of a message-topic stream source.
RELAY_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One row per message and attempt to deliver it; delivered_at is null if it failed.
RELAY_DELIVERIES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("delivered_at", T.TimestampType()),
])

CSV_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sales_orders": SALES_ORDERS,
    "product_vendors": PRODUCT_VENDORS,
    "student_scores": STUDENT_SCORES,
    "trees": TREES,
    "text_lines": TEXT_LINES,
    "relay_messages": RELAY_MESSAGES,
    "relay_deliveries": RELAY_DELIVERIES,
    "csv_files": CSV_FILES,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    if "://" in folder:
        return folder.rstrip("/") + f"/{name}.parquet"
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder with its fixed schema.

    The schema is passed to the reader, so no footer sampling happens and a
    later ``select`` narrows the Parquet ``ReadSchema`` to what is used.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` as Parquet and read back, so that no later use computes it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Files per micro-batch when a table is replayed as a stream: bounds the size
# of one batch (and of its state-store update) when a table has many files.
REPLAY_FILES_PER_TRIGGER = 64


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = REPLAY_FILES_PER_TRIGGER) -> DataFrame:
    """Read a table as a file stream: every new Parquet file is new input.

    The last letter of the path is written as a pattern, which Spark resolves in
    whatever store holds the table; a single file and a folder of part files then
    read alike, ``max_files_per_trigger`` files at a time.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
