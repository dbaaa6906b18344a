"""Batch jobs over a message topic: payload text, invalid payloads, statistics.

The topic is stored in the column layout a message stream source delivers:
``key, value, topic, partition, offset, timestamp, timestampType``.
``(topic, partition, offset)`` identifies a message. Payloads are opaque
bytes; the relay forwards them as UTF-8 text (:mod:`verdant.functions.utf8`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.utf8 import is_valid_utf8, payload_text, replacement_count
from verdant.sources.tables import read_table

DEFAULT_TOPIC = "tree_updates"


def payload_texts(messages: DataFrame) -> DataFrame:
    """Each non-null payload as repaired UTF-8 text and back as bytes."""
    text = payload_text("value")
    return (messages.where(F.col("value").isNotNull())
            .select("topic", "partition", "offset", text.alias("text"),
                    text.cast("binary").alias("data")))


def invalid_utf8_payloads(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not valid UTF-8, with size and repairs needed."""
    return (messages.where(F.col("value").isNotNull() & ~is_valid_utf8("value"))
            .select("topic", "partition", "offset",
                    F.octet_length("value").cast("int").alias("n_bytes"),
                    replacement_count("value").alias("replacements")))


def relay_partition_stats(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, null payloads, offset and time range."""
    return (messages.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("value").isNull(), True)).alias("null_values"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp")))


def relay_duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads occurring at two or more positions of a topic.

    Two passes keep large payloads out of the first shuffle: count rows per
    (topic, SHA-256 of the payload), which moves 32 bytes per row; then take
    only rows whose hash occurs twice or more and group those by the exact
    bytes, so the result is exact even if two payloads shared a hash. The
    first position is the one with the smallest offset, then the smaller
    partition; ``min`` of an (offset, partition) pair keeps the aggregate
    decomposable, so a payload repeated everywhere is reduced map-side.
    """
    present = messages.where(F.col("value").isNotNull()).withColumn("_h", F.sha2(F.col("value"), 256))
    repeated = (present.groupBy("topic", "_h").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select("topic", "_h"))
    first = F.min(F.struct(F.col("offset").alias("o"), F.col("partition").alias("p")))
    return (present.join(repeated, ["topic", "_h"], "left_semi")
            .groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
            .where(F.col("copies") >= 2)
            .select("topic", "value", "copies", F.col("_first.p").alias("first_partition"),
                    F.col("_first.o").alias("first_offset")))


def relay_key_counts(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages per key in one topic and each key's share of the topic.

    The topic total is a scalar subquery, evaluated once and used as a
    constant, instead of a window over all keys.
    """
    rows = messages.where(F.col("topic") == topic)
    total = rows.select(F.count(F.lit(1))).scalar()
    return (rows.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
            .select("key", "messages", (F.col("messages") / total).alias("share")))


# Jobs over a data folder ---------------------------------------------------

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "relay_messages")


def payload_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """``payload_texts`` over the messages of ``folder``."""
    return payload_texts(_messages(spark, folder))


def invalid_utf8_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """``invalid_utf8_payloads`` over the messages of ``folder``."""
    return invalid_utf8_payloads(_messages(spark, folder))


def relay_partition_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """``relay_partition_stats`` over the messages of ``folder``."""
    return relay_partition_stats(_messages(spark, folder))


def relay_duplicate_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """``relay_duplicate_payloads`` over the messages of ``folder``."""
    return relay_duplicate_payloads(_messages(spark, folder))


def relay_key_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """``relay_key_counts`` for the default topic over ``folder``."""
    return relay_key_counts(_messages(spark, folder))


# The same results stated in SQL over the tables, used to check the jobs ----

RELAY_PARTITION_STATS_SQL = """
SELECT topic, partition, COUNT(*) AS messages, COUNT(*) FILTER (WHERE value IS NULL) AS null_values,
       MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MIN(timestamp) AS first_timestamp, MAX(timestamp) AS last_timestamp
FROM relay_messages GROUP BY topic, partition
"""

RELAY_DUPLICATE_PAYLOADS_SQL = """
SELECT topic, value, COUNT(*) AS copies,
       arg_min(partition, ("offset", partition)) AS first_partition,
       MIN("offset") AS first_offset
FROM relay_messages WHERE value IS NOT NULL
GROUP BY topic, value HAVING COUNT(*) >= 2
"""

RELAY_KEY_COUNTS_SQL = """
SELECT key, COUNT(*) AS messages,
       COUNT(*) / (SELECT COUNT(*) FROM relay_messages WHERE topic = 'tree_updates') AS share
FROM relay_messages WHERE topic = 'tree_updates' GROUP BY key
"""
