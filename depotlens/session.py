"""Spark session settings and shared storage locations.

Every job runs on a session with UTC time, adaptive query execution (runtime
re-planning, partition coalescing and skew-join splitting) and no web UI.
Intermediate tables and checkpoints go to the folder named by
``spark.checkpoint.dir``; that folder must be shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_CONF = "depotlens.output.dir"

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "depotlens",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Settings a job relies on for correct results, set on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh private folder; a cluster
    without a shared folder is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="depotlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for the tables jobs write: ``depotlens.output.dir`` or a folder
    beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/")
    # the context appends a random folder to the configured path; keep outputs beside it
    return root.rsplit("/", 1)[0] + "/depotlens-tables" if "/" in root else root + "/depotlens-tables"


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path of one output table of a job over ``data_dir`` in this run.

    Outputs live under the application id, so a job only ever replaces
    tables written earlier in the same run, never those of other runs.
    """
    run = spark.sparkContext.applicationId
    return "/".join([output_root(spark), dataset_tag(data_dir), run, *parts])


def stream_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Stable path of a streaming job's sinks and checkpoints, shared by its restarts."""
    return "/".join([output_root(spark), dataset_tag(data_dir), "streams", *parts])
