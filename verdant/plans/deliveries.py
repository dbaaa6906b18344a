"""Reports over the relay's delivery log: lag per micro-batch, and broken promises.

The log has a row per message and attempt; ``delivered_at`` is null where the
target did not accept the message. A message is known by its position: topic,
partition and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.grouping import percentile_per_group
from verdant.session import run_folder
from verdant.sources.tables import read_table, stored

POSITION = ["topic", "partition", "offset"]


def delivery_lags(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(batch_id, lag): microseconds from a message's producer time to its first delivery in a micro-batch.

    One row per message of each micro-batch of the log; the lag is null for a message that
    is not known or did not arrive. Clocks that disagree give negative lags.
    """
    first = deliveries.groupBy("batch_id", *POSITION).agg(F.min("delivered_at").alias("delivered_at"))
    sent = messages.groupBy(*POSITION).agg(F.min("timestamp").alias("timestamp"))
    lag = F.unix_micros("delivered_at") - F.unix_micros("timestamp")
    return first.join(sent, POSITION, "left").select("batch_id", lag.alias("lag"))


def lag_report(lags: DataFrame) -> DataFrame:
    """How many messages each micro-batch delivered, and their mean, 95th percentile and greatest lag in seconds."""
    # whole microseconds add up to the same sum in any order
    figures = lags.groupBy("batch_id").agg(F.count("lag").alias("messages"), F.sum(F.col("lag").cast("decimal(20,0)")).alias("sum"),
                                           F.max("lag").alias("max"))
    return (figures.join(percentile_per_group(lags, "batch_id", "lag", 95), "batch_id", "left")
            .select("batch_id", "messages", F.try_divide(F.col("sum").cast("double") / 1e6, "messages").alias("avg_lag_s"),
                    (F.col("lag") / 1e6).alias("p95_lag_s"), (F.col("max") / 1e6).alias("max_lag_s")))


def delivery_audit(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Positions that break the promise to deliver each payload, with a finding.

    ``missing``: a payload that never reached the target; ``repeated``: one that
    reached it more than once; ``unexpected``: a delivery without a payload.
    """
    sent = messages.groupBy(*POSITION).agg(F.bool_or(F.col("value").isNotNull()).alias("due"))
    done = (deliveries.where("delivered_at is not null").groupBy(*POSITION)
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("delivered_at").alias("first_delivered_at"),
                 F.max("delivered_at").alias("last_delivered_at")))
    due, times = F.coalesce("due", F.lit(False)), F.coalesce("deliveries", F.lit(0))
    finding = (F.when(due & (times == 0), "missing").when(due & (times > 1), "repeated")
               .when(~due & (times > 0), "unexpected"))
    return (sent.join(done, POSITION, "full_outer")
            .select(*POSITION, finding.alias("finding"), times.alias("deliveries"),
                    "first_delivered_at", "last_delivered_at")
            .where("finding is not null"))


def relay_delivery_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    """``lag_report`` over the messages and the delivery log of ``folder``."""
    lags = delivery_lags(read_table(spark, folder, "relay_messages"), read_table(spark, folder, "relay_deliveries"))
    return lag_report(stored(lags, run_folder(spark, "delivery-lags")))


def relay_delivery_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """``delivery_audit`` over the messages and the delivery log of ``folder``."""
    return delivery_audit(read_table(spark, folder, "relay_messages"), read_table(spark, folder, "relay_deliveries"))


# The same results stated in SQL over the tables, used to check the jobs ----

RELAY_DELIVERY_LAG_SQL = """
WITH sent AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM relay_messages),
first AS (
  SELECT batch_id, topic, "partition", "offset", MIN(delivered_at) AS delivered_at
  FROM relay_deliveries GROUP BY ALL
), lags AS (
  SELECT batch_id, epoch_us(delivered_at) - epoch_us("timestamp") AS lag
  FROM first LEFT JOIN sent USING (topic, "partition", "offset"))
SELECT batch_id, COUNT(lag) AS messages, CAST(SUM(lag) AS DOUBLE) / 1e6 / COUNT(lag) AS avg_lag_s,
       quantile_disc(lag, 0.95) / 1e6 AS p95_lag_s, MAX(lag) / 1e6 AS max_lag_s
FROM lags GROUP BY batch_id
"""

RELAY_DELIVERY_AUDIT_SQL = """
WITH done AS (
  SELECT topic, "partition", "offset", COUNT(*) AS deliveries,
         MIN(delivered_at) AS first_delivered_at, MAX(delivered_at) AS last_delivered_at
  FROM relay_deliveries WHERE delivered_at IS NOT NULL GROUP BY ALL
), due AS (SELECT DISTINCT topic, "partition", "offset" FROM relay_messages WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", 'missing' AS finding, 0::BIGINT AS deliveries,
       NULL::TIMESTAMPTZ AS first_delivered_at, NULL::TIMESTAMPTZ AS last_delivered_at
FROM due ANTI JOIN done USING (topic, "partition", "offset")
UNION ALL
SELECT topic, "partition", "offset", 'repeated', deliveries, first_delivered_at, last_delivered_at
FROM done SEMI JOIN due USING (topic, "partition", "offset") WHERE deliveries > 1
UNION ALL
SELECT topic, "partition", "offset", 'unexpected', deliveries, first_delivered_at, last_delivered_at
FROM done ANTI JOIN due USING (topic, "partition", "offset")
"""
