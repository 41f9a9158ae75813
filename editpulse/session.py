"""Session settings and shared helpers that every job uses."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Session settings for large inputs. Adaptive execution re-plans joins from runtime sizes, splits
# skewed join partitions (a bot holding a large share of rows) and merges small shuffle partitions,
# so the initial partition count can be generous. Scan splits of 256 MB keep tasks few but small
# enough to parse in memory.
SCALE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}


# For streams: the first run fixes the number of state partitions, and adaptive execution does not merge
# them, so each micro-batch runs this many tasks. RocksDB keeps state on disk rather than in memory.
STREAM_SETTINGS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def create_session(app_name: str = "editpulse", master: str | None = None, **overrides: str) -> SparkSession:
    """A session with :data:`SCALE_SETTINGS`, plus ``overrides`` (setting name to value).

    ``spark.checkpoint.dir`` must point at shared storage on a cluster; see :func:`shared_dir`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC: dates, seconds and stamps in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder), which must name a
    folder that every executor can reach.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    For a small intermediate table that several later passes read (a model fit, say): each pass
    then reads the copy instead of recomputing it from raw input, and the copy survives lost
    executors because it lives in shared storage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
