"""The current state of every tree, kept up to date from the stream of tree updates.

A message's key is the tree's id, its value the new state; a message without value
deletes the tree. Deletions are remembered, so that an older message that arrives later
cannot bring a tree back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.session import run_folder
from verdant.sources.tables import read_table_stream
from verdant.streaming.relay import DEFAULT_TOPIC
from verdant.streaming.runner import KeyedTable, run_available

# What makes one message newer than another of the same key.
AGE = ["timestamp", "partition", "offset"]


def keep_latest(spark: SparkSession, messages: DataFrame, folder: str, checkpoint: str,
                topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Bring the table in ``folder`` up to date with the stream; returns the trees that exist.

    Each tree has the value of its newest message with that message's position and time.
    A run that stops goes on from ``checkpoint``.
    """
    table = KeyedTable(spark, folder, ["key"], AGE)
    updates = (messages.where((F.col("topic") == topic) & F.col("key").isNotNull())
               .select("key", "value", "partition", "offset", "timestamp"))
    run_available(updates.writeStream.foreachBatch(table.write).option("checkpointLocation", checkpoint))
    return table.current().where("value is not null")


def latest_tree_updates_job(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """``keep_latest`` over the topic table of ``folder``."""
    root = run_folder(spark, "latest_tree_updates")
    return keep_latest(spark, read_table_stream(spark, folder, "relay_messages"),
                       f"{root}/trees", f"{root}/checkpoint", topic)


# The same result stated in SQL over the table, used to check the job
LATEST_TREE_UPDATES_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS n
  FROM relay_messages WHERE topic = 'tree_updates' AND key IS NOT NULL)
SELECT key, value, "partition", "offset", "timestamp" FROM ranked WHERE n = 1 AND value IS NOT NULL
"""
