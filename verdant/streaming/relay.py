"""The message relay: copy one topic's payloads to a target stream.

Source and target are chosen by name from job settings (a plain dict, e.g.
loaded from JSON)::

    {
      "job": {"name": "trees-relay", "checkpoint_location": "s3://.../ckpt"},
      "sources": [{"name": "TreesConsumer", "format": "kafka", "topic": "trees",
                   "options": {"bootstrap.servers": "..."}}],
      "targets": [{"name": "TreesProducer", "format": "kinesis",
                   "stream": "tree-updates", "options": {"region": "eu-west-1"},
                   "partition_key": "payload_hash"}],
    }

``partition_key`` is ``constant`` (one shard takes every record, in order; the
default) or ``payload_hash`` (records spread over all shards).
The first endpoint with the requested name is used; a missing name raises.
Option values are never logged (they hold credentials).

Each delivered row is ``partition_key`` and ``data``: the payload read as
UTF-8 with invalid bytes repaired, re-encoded. Null payloads are skipped,
repeated payloads are each delivered. The query is stateless and keeps its
offsets in the checkpoint: after a failure it re-runs the failed micro-batch,
so every payload reaches the target at least once (exactly once for folder
targets, whose file sink commits each batch once).

The Kinesis target is a Python stream writer: each task sends its rows in
``put_records`` calls of at most 500 records and 5 MiB, retries rejected
records with backoff, and raises when records are still rejected, which
fails the query.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import StreamingQueryException

from verdant.functions.utf8 import payload_bytes
from verdant.session import run_folder
from verdant.sources.streams import topic_messages
from verdant.sources.tables import read_table_stream
from verdant.streaming.runner import batch_writer, run_available

DEFAULT_TOPIC = "tree_updates"
# Limits of one put_records call to a Kinesis data stream.
MAX_RECORDS_PER_CALL = 500
MAX_BYTES_PER_CALL = 5 * 1024 * 1024
MAX_RECORD_BYTES = 1024 * 1024


def constant_key(value: str = "0") -> Column:
    """The same partition key for every record (all records go to one shard)."""
    return F.lit(value)


def spread_key() -> Column:
    """A partition key from the hash of the delivered bytes, spreading records over shards."""
    return F.sha2(payload_bytes("value"), 256)


# How the settings of a target name the partition key of its records.
PARTITION_KEYS = {"constant": constant_key, "payload_hash": spread_key}


def relay_rows(messages: DataFrame, topic: str = DEFAULT_TOPIC,
               partition_key: Column | None = None) -> DataFrame:
    """Rows to deliver: ``partition_key`` and the repaired payload ``data``."""
    key = partition_key if partition_key is not None else constant_key()
    return (messages.where((F.col("topic") == topic) & F.col("value").isNotNull())
            .select(key.alias("partition_key"), payload_bytes("value").alias("data")))


def positioned_rows(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Rows to deliver with their source position: ``topic, partition, offset, data``."""
    return (messages.where((F.col("topic") == topic) & F.col("value").isNotNull())
            .select("topic", "partition", "offset", payload_bytes("value").alias("data")))


# Kinesis writer -------------------------------------------------------------

@dataclass
class SentRecords(WriterCommitMessage):
    """What one task delivered."""

    records: int


# Options of a Kinesis target and the client arguments that they set.
SESSION_OPTIONS = {
    "region": "region_name", "profile": "profile_name", "access_key_id": "aws_access_key_id",
    "secret_access_key": "aws_secret_access_key", "session_token": "aws_session_token"}
CLIENT_OPTIONS = {"endpoint": "endpoint_url", "api_version": "api_version"}
WRITER_OPTIONS = {"stream", "max_attempts"}


def client_arguments(options: dict[str, str]) -> tuple[dict[str, str], dict[str, str], dict[str, Any]]:
    """The session's and the client's arguments that ``options`` set, and the client's configuration.

    Options with no meaning here, such as ``connect_timeout``, are the client's own.
    """
    own = {o: v for o, v in options.items() if o not in {*SESSION_OPTIONS, *CLIENT_OPTIONS, *WRITER_OPTIONS}}
    return ({name: options[o] for o, name in SESSION_OPTIONS.items() if o in options},
            {name: options[o] for o, name in CLIENT_OPTIONS.items() if o in options},
            {o: int(v) if str(v).isdecimal() else {"true": True, "false": False}.get(str(v).lower(), v) for o, v in own.items()})


def boto3_kinesis(options: dict[str, str]) -> Any:
    """A Kinesis client from boto3; without credentials in ``options``, by the default chain."""
    import boto3
    from botocore.config import Config
    session, client, config = client_arguments(options)
    return boto3.session.Session(**session).client("kinesis", config=Config(**config), **client)


def kinesis_sink(client_factory: Callable[[dict[str, str]], Any] = boto3_kinesis,
                 name: str = "kinesis") -> type[DataSource]:
    """A data source class writing ``(partition_key, data)`` rows to Kinesis, from streams and batches.

    ``client_factory(options)`` runs on the executors and returns an object
    with boto3's ``put_records(StreamName=..., Records=[...])``. Register the
    class with ``spark.dataSource.register`` and write with ``format(name)``
    and option ``stream``; ``max_attempts`` (default 5) bounds the retries.
    """

    class Sender:
        def __init__(self, options: dict[str, str]):
            self.options = dict(options)
            self.stream = self.options["stream"]
            self.max_attempts = int(self.options.get("max_attempts", "5"))

        def _send(self, client, records: list[dict]) -> None:
            pending = records
            for attempt in range(self.max_attempts):
                reply = client.put_records(StreamName=self.stream, Records=pending)
                if not reply.get("FailedRecordCount"):
                    return
                pending = [rec for rec, res in zip(pending, reply["Records"]) if res.get("ErrorCode")]
                time.sleep(min(0.1 * 2 ** attempt, 5.0))
            raise RuntimeError(f"{len(pending)} records were rejected by stream "
                               f"{self.stream} after {self.max_attempts} attempts")

        def write(self, iterator) -> SentRecords:
            client = client_factory(self.options)
            batch: list[dict] = []
            size = sent = 0
            for chunk in iterator:
                keys = chunk.column("partition_key").to_pylist()
                data = chunk.column("data").to_pylist()
                for key, payload in zip(keys, data):
                    record_size = len(payload) + len(key.encode("utf-8"))
                    if record_size > MAX_RECORD_BYTES:
                        raise ValueError(f"record of {record_size} bytes exceeds the 1 MiB limit")
                    if batch and (len(batch) == MAX_RECORDS_PER_CALL
                                  or size + record_size > MAX_BYTES_PER_CALL):
                        self._send(client, batch)
                        sent += len(batch)
                        batch, size = [], 0
                    batch.append({"Data": payload, "PartitionKey": key})
                    size += record_size
            if batch:
                self._send(client, batch)
                sent += len(batch)
            return SentRecords(sent)

        def commit(self, messages, *batch_id) -> None:
            return None

        def abort(self, messages, *batch_id) -> None:
            return None

    class StreamSender(Sender, DataSourceStreamArrowWriter):
        pass

    class BatchSender(Sender, DataSourceArrowWriter):
        pass

    class KinesisSink(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return "partition_key string, data binary"

        def streamWriter(self, schema, overwrite):
            return StreamSender(self.options)

        def writer(self, schema, overwrite):
            return BatchSender(self.options)

    return KinesisSink


# Settings and routing ---------------------------------------------------------

def endpoint(settings: dict, side: str, name: str) -> dict:
    """The first endpoint called ``name`` among ``settings[side]``."""
    for candidate in settings.get(side) or []:
        if candidate.get("name") == name:
            return candidate
    raise KeyError(f"no {side[:-1]} named {name!r} in the job settings")


def redacted(settings: dict) -> dict:
    """The settings with every option value hidden, safe to log."""
    def hide(ep: dict) -> dict:
        return {**ep, "options": {k: "***" for k in (ep.get("options") or {})}}
    return {**settings, "sources": [hide(e) for e in settings.get("sources") or []],
            "targets": [hide(e) for e in settings.get("targets") or []]}


def open_source(spark: SparkSession, source: dict) -> DataFrame:
    """A stream of messages for a source endpoint.

    ``format`` is ``kafka`` (topic and client options), ``table`` (a topic
    stored as a Parquet table, streamed file by file) or any Spark stream
    format with its ``options``.
    """
    fmt = source["format"]
    if fmt == "kafka":
        return topic_messages(spark, source["topic"], source.get("options") or {},
                              source.get("starting_offsets", "latest"))
    if fmt == "table":
        return read_table_stream(spark, source["folder"], source.get("table", "relay_messages"))
    reader = spark.readStream.format(fmt).options(**(source.get("options") or {}))
    return reader.load(source["path"]) if "path" in source else reader.load()


def _kinesis_format(spark: SparkSession, target: dict) -> tuple[str, dict[str, str]]:
    """The registered format and the options for a Kinesis target."""
    name = f"kinesis_{uuid.uuid4().hex[:8]}"
    spark.dataSource.register(kinesis_sink(target.get("client_factory", boto3_kinesis), name))
    return name, {"stream": target["stream"], **(target.get("options") or {})}


def start_target(spark: SparkSession, rows: DataFrame, target: dict, checkpoint: str,
                 query_name: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Start writing ``rows`` to a target endpoint, checkpointing at ``checkpoint``."""
    fmt, options = target["format"], target.get("options") or {}
    if fmt == "kinesis":
        fmt, options = _kinesis_format(spark, target)
    elif "path" in target:
        options = {**options, "path": target["path"]}
    writer = (rows.writeStream.format(fmt).options(**options).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_to_target(spark: SparkSession, target: dict) -> Callable[[DataFrame, int], None]:
    """A function that writes the rows of one micro-batch to a target endpoint.

    It serves streams that feed more than one place. A folder gets each micro-batch
    once, a Kinesis stream at least once.
    """
    if target["format"] != "kinesis":
        return batch_writer(target["path"], target["format"])
    fmt, options = _kinesis_format(spark, target)
    return lambda rows, batch_id: rows.write.format(fmt).mode("append").options(**options).save()


def route(spark: SparkSession, settings: dict, source_name: str, target_name: str,
          available_now: bool = False, partition_key: Column | None = None) -> StreamingQuery:
    """Connect the named source to the named target and start the relay.

    Records get ``partition_key``, or else the key that the target's settings name.
    """
    source = endpoint(settings, "sources", source_name)
    target = endpoint(settings, "targets", target_name)
    if partition_key is None:
        partition_key = PARTITION_KEYS[target.get("partition_key", "constant")]()
    job = settings.get("job") or {}
    messages = open_source(spark, source)
    rows = relay_rows(messages, source.get("topic", DEFAULT_TOPIC), partition_key)
    return start_target(spark, rows, target, job["checkpoint_location"],
                        job.get("name"), available_now)


def run_with_recovery(start: Callable[[], StreamingQuery], max_restarts: int = 3) -> int:
    """Run a query until it ends, restarting it from its checkpoint after a failure.

    Returns how many restarts were needed; raises when ``max_restarts`` is
    exceeded. A restart re-runs the failed micro-batch, so delivery is at
    least once; a restart with no new input sends nothing.
    """
    for attempt in range(max_restarts + 1):
        try:
            start().awaitTermination()
            return attempt
        except StreamingQueryException:
            if attempt == max_restarts:
                raise
    return max_restarts


# Jobs over a data folder ------------------------------------------------------

def table_settings(folder: str, target_folder: str, checkpoint: str,
                   topic: str = DEFAULT_TOPIC) -> dict:
    """Settings relaying the topic table of ``folder`` into a Parquet folder."""
    return {
        "job": {"name": None, "checkpoint_location": checkpoint},
        "sources": [{"name": "TreesConsumer", "format": "table", "folder": folder,
                     "table": "relay_messages", "topic": topic}],
        "targets": [{"name": "TreesProducer", "format": "parquet", "path": target_folder}],
    }


def stream_relay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Relay the topic table of ``folder`` (standing in for the topic) to a folder target."""
    root = run_folder(spark, "stream_relay")
    settings = table_settings(folder, f"{root}/target", f"{root}/checkpoint")
    route(spark, settings, "TreesConsumer", "TreesProducer", available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/target")


def stream_route_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route by endpoint names from job settings; returns what reached the target."""
    root = run_folder(spark, "stream_route")
    settings = table_settings(folder, f"{root}/target", f"{root}/checkpoint")
    query = route(spark, settings, "TreesConsumer", "TreesProducer", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/target")


def relay_spread_over_shards_job(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Relay the topic table of ``folder`` with a partition key for each payload."""
    root = run_folder(spark, "relay_spread_over_shards")
    settings = table_settings(folder, f"{root}/target", f"{root}/checkpoint", topic)
    settings["targets"][0]["partition_key"] = "payload_hash"
    route(spark, settings, "TreesConsumer", "TreesProducer", available_now=True).awaitTermination()
    return spark.read.parquet(f"{root}/target")


def relay_to_folder(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str,
                    topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Relay a topic into a Parquet folder exactly once per message."""
    run_available(positioned_rows(messages, topic).writeStream.format("parquet")
                  .outputMode("append").option("path", out)
                  .option("checkpointLocation", checkpoint))
    return spark.read.parquet(out)


def relay_to_folder_job(spark: SparkSession, folder: str) -> DataFrame:
    """``relay_to_folder`` over the topic table of ``folder``."""
    root = run_folder(spark, "relay_to_folder")
    return relay_to_folder(spark, read_table_stream(spark, folder, "relay_messages"),
                           f"{root}/target", f"{root}/checkpoint")


def relay_restart_recovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rehearse a failure of the relay: break the first run off midway, then resume it.

    About one message in a hundred fails the first run's write. The next run goes on
    from the checkpoint; returns what reached the target.
    """
    root = run_folder(spark, "relay_restart_recovery")
    settings = table_settings(folder, f"{root}/target", f"{root}/checkpoint")
    broken = F.when(F.pmod(F.xxhash64("value"), F.lit(100)) == 0, F.raise_error(F.lit("rehearsed failure")))
    keys = iter([broken.otherwise(constant_key())])
    run_with_recovery(lambda: route(spark, settings, "TreesConsumer", "TreesProducer",
                                    available_now=True, partition_key=next(keys, None)))
    return spark.read.parquet(f"{root}/target")
