"""The history of every tree, kept up to date from the stream of tree updates.

Each message that changes a tree's value starts a state, which lasts until the next one
starts. A message that arrives late takes its place by time and corrects the states
around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.session import run_folder
from verdant.sources.tables import read_table_stream
from verdant.streaming.latest import AGE
from verdant.streaming.relay import DEFAULT_TOPIC
from verdant.streaming.runner import KeyedTable, run_available


def _beside(messages: DataFrame, value: Column, name: str, later: bool = False) -> DataFrame:
    """``messages`` with a struct of ``value`` from the key's message just before, or just after.

    Messages are ordered hour by hour, and then only the hours of a key, so a key with
    most of the messages is not sorted in one task.
    """
    turn, end = (F.desc, F.min_by) if later else (F.asc, F.max_by)
    messages = messages.withColumn("hour", F.date_trunc("hour", "timestamp"))
    hours = (messages.groupBy("key", "hour").agg(end(F.struct(value), F.struct(*AGE)).alias("end"))
             .withColumn("end", F.lag("end").over(Window.partitionBy("key").orderBy(turn("hour")))))
    own = F.lag(F.struct(value)).over(Window.partitionBy("key", "hour").orderBy(*map(turn, AGE)))
    return (messages.withColumn(name, own).join(hours, ["key", "hour"])
            .withColumn(name, F.coalesce(name, "end")).drop("hour", "end"))


def with_states(messages: DataFrame) -> DataFrame:
    """``messages`` with whether each starts a state, and when that state ends."""
    marked = (_beside(messages, F.col("value").alias("value"), "before")
              .withColumn("starts", F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value"))).drop("before"))
    states = _beside(marked.where("starts"), F.col("timestamp").alias("at"), "next", later=True)
    return (states.withColumn("valid_to", F.col("next.at")).drop("next")
            .unionByName(marked.where("not starts").withColumn("valid_to", F.lit(None).cast("timestamp"))))


def keep_history(spark: SparkSession, messages: DataFrame, folder: str, checkpoint: str,
                 topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Bring the history in ``folder`` up to date with the stream; returns the states with a value.

    Each micro-batch works out the states of the keys that it brings anew, from all their
    messages. A run that stops goes on from ``checkpoint``.
    """
    columns = ["key", "value", "partition", "offset", "timestamp"]
    table = KeyedTable(spark, folder, ["partition", "offset"])

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            known = table.before(batch_id).select(*columns)
            batch = batch.unionByName(known.join(batch.select("key").distinct(), "key", "left_semi"))
        table.write(with_states(batch.dropDuplicates(["partition", "offset"])), batch_id)

    updates = messages.where((F.col("topic") == topic) & F.col("key").isNotNull()).select(*columns)
    run_available(updates.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return (table.current().where("starts and value is not null")
            .select("key", "value", F.col("timestamp").alias("valid_from"), "valid_to", "partition", "offset"))


def tree_update_history_job(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """``keep_history`` over the topic table of ``folder``."""
    root = run_folder(spark, "tree_update_history")
    return keep_history(spark, read_table_stream(spark, folder, "relay_messages"),
                        f"{root}/history", f"{root}/checkpoint", topic)


# The same result stated in SQL over the table, used to check the job
TREE_UPDATE_HISTORY_SQL = """
WITH marked AS (
  SELECT *, LAG(value) OVER w AS before, ROW_NUMBER() OVER w AS n
  FROM relay_messages WHERE topic = 'tree_updates' AND key IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY "timestamp", "partition", "offset")),
states AS (
  SELECT *, LEAD("timestamp") OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset") AS valid_to
  FROM marked WHERE n = 1 OR value IS DISTINCT FROM before)
SELECT key, value, "timestamp" AS valid_from, valid_to, "partition", "offset" FROM states WHERE value IS NOT NULL
"""
