"""Spark session defaults and the shared work folder for checkpoints and tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "eventide") -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time zone (all stored times are UTC instants), adaptive query
    execution with partition coalescing and skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). Only a
    local session without the setting gets a fresh private folder, which is
    then recorded in the session so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or _conf(spark, CHECKPOINT_CONF)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="eventide-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def work_path(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def scan_bucket_seconds(spark: SparkSession, default: int = 60) -> int:
    """Width of the time buckets of the ordered scans (``eventide.scan.bucketSeconds``)."""
    return int(spark.conf.get("eventide.scan.bucketSeconds", str(default)))


def pane_chunk_seconds(spark: SparkSession, default: int = 60) -> int:
    """Width of the chunks of the pane scans (``eventide.scan.chunkSeconds``)."""
    return int(spark.conf.get("eventide.scan.chunkSeconds", str(default)))
