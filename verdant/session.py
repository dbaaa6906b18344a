"""Session settings and the shared working folder for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime join choice,
# partition coalescing, skew splitting) and UTC so that time windows and
# rendered timestamps do not depend on the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # windows of a replay stay open for long; their counts belong on disk
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "verdant", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so that ``spark-submit`` decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh private folder, so that tests and
    laptop runs work; on a cluster the setting is required because a
    machine-local folder would not survive the loss of that machine.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: only the session setting is visible
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        return root
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running stream jobs on a cluster")
    local = tempfile.mkdtemp(prefix="verdant-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return _join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)
