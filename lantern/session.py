"""Session construction and the shared work folder.

Jobs that write tables (ingest, header refresh, deletes, streaming sinks)
need a folder every executor can reach. The folder comes from the session's
``spark.checkpoint.dir`` setting, which a cluster points at shared storage.
Only a local-mode session without that setting gets a fresh folder of its
own, so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "lantern", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions; one conversation can hold a
    tenth of all logs, so skew handling matters. Streaming state (per hour,
    provider pair or conversation) lives in RocksDB on local disk rather
    than on the JVM heap, so millions of conversations fit.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a new folder is created and set as the
    context's checkpoint folder; on a cluster an unset value is an error, because a folder local
    to one machine would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value.rstrip("/") + "/rdd")
        return value.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lantern-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
