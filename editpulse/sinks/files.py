"""File sinks: text chunks, tables partitioned by date, and the keyed write log of the serving store."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 10_000_000


def write_text_chunks(lines: DataFrame, path: str, max_rows: int = DEFAULT_CHUNK_ROWS) -> None:
    """Write ``value`` as text files of at most ``max_rows`` lines each.

    Every task writes its own files and starts a new one when the cap is reached, so the final
    partial chunk is written like the others and no line is lost. Names and order are Spark's.
    """
    lines.select("value").write.mode("errorifexists").option("maxRecordsPerFile", max_rows).text(path)


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write Parquet, optionally partitioned so readers prune to the folders they need."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def archive_by_date(edits: DataFrame, path: str, date_column: str = "edit_date") -> None:
    """Append edits under one folder per date.

    Rows are rebalanced by date before the write: adaptive execution clusters each date into few
    tasks (so few files per date) but splits a date that holds a large share of all rows across
    several tasks, so a hot day is not written by one task.
    """
    edits.hint("rebalance", date_column).write.mode("append").partitionBy(date_column).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch of keyed rows into the log at ``path`` as folder ``batch_id=N``.

    Rewriting the same batch replaces that folder only, so a batch replayed after a restart leaves
    the log as it was. Readers resolve the log with a per-key ``max_by`` over ``batch_id``.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def holds_nothing(err: AnalysisException) -> bool:
    """Whether a read failed because nothing was written yet, rather than for another reason."""
    return err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, from one listing of its folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or ()]


def _snapshot(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """Folder of a log's newest finished snapshot and the last batch in it."""
    done = [mark.split("/")[-2] for mark in _found(spark, f"{path}/_snapshots/upto=*/_SUCCESS")]
    done = [(int(name.removeprefix("upto=").split("-")[0]), name) for name in done]
    return (f"{path}/_snapshots/{max(done)[1]}", max(done)[0]) if done else None


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(folder.split("batch_id=")[-1]) for folder in _found(spark, f"{path}/batch_id=*"))


def compact_batches(spark: SparkSession, path: str, keys: list[str], schema: str, keep: int = 100) -> None:
    """Fold all but the ``keep`` newest batches of a write log into one snapshot.

    The snapshot holds, per key, the row of the latest old batch. Readers turn to it once it is complete, so
    stopping midway changes nothing, and then open only the batches after it. The old batch folders are left
    for the storage's own clean-up.
    """
    old = _batch_ids(spark, path)[:-keep]
    before = _snapshot(spark, path)
    if not old or (before and before[1] >= old[-1]):
        return
    rows = read_compacted(spark, path, schema).filter(F.col("batch_id") <= old[-1])
    values = [c for c in rows.columns if c not in (*keys, "batch_id", "snapshot")]
    latest = [F.max_by(c, "batch_id").alias(c) for c in values]
    folded = rows.groupBy(*keys).agg(*latest, F.max("batch_id").alias("batch_id"))
    folded.write.parquet(f"{path}/_snapshots/upto={old[-1]}-{uuid.uuid4().hex[:8]}")


def read_compacted(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a write log with their ``batch_id``, and whether they come from its ``snapshot``.

    ``schema`` gives the logged columns. Only the batches after the snapshot are opened.
    """
    full = f"{schema}, batch_id bigint"
    found = _snapshot(spark, path)
    if found is None:
        return _read_all(spark, path, full).withColumn("snapshot", F.lit(False))
    folder, upto = found
    rows = spark.read.schema(full).parquet(folder).withColumn("snapshot", F.lit(True))
    newer = [f"{path}/batch_id={i}" for i in _batch_ids(spark, path) if i > upto]
    if newer:
        recent = spark.read.option("basePath", path).schema(full).parquet(*newer)
        rows = rows.unionByName(recent.withColumn("snapshot", F.lit(False)))
    return rows


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows of a write log with their ``batch_id``; of batches in a snapshot, those that still count.

    With ``schema`` (the logged columns, without ``batch_id``) a log that holds no rows yet reads as
    an empty table instead of failing.
    """
    if schema is None:
        return spark.read.parquet(path)
    return read_compacted(spark, path, schema).drop("snapshot")


def _read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not holds_nothing(err):
            raise
        return spark.createDataFrame([], schema)
