"""Streaming jobs on small staged micro-batches: cross-batch counts, lateness, restarts, retries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from editpulse.sinks import files
from editpulse.streaming import jobs

ONCE = {"availableNow": True}
BASE = dt.datetime(2024, 3, 1, 0, 0, 0)
SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)


def message(user: str, second: int, rev: int) -> bytes:
    """A made-up revision line by ``user``, stamped ``second`` seconds after BASE."""
    stamp = (BASE + dt.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S")
    return f"REVISION 1 {rev} Page 2024-01-01T00:00:00Z {user} 5\n {stamp}".encode()


class Staging:
    """Writes one Parquet file per micro-batch with rising modification times."""

    def __init__(self) -> None:
        self.dir = tempfile.mkdtemp(prefix="stream-in-")
        self.n = 0
        self.offset = 0

    def add(self, values: list[bytes | None]) -> None:
        rows = {
            "key": [None] * len(values),
            "value": values,
            "topic": ["edits"] * len(values),
            "partition": [0] * len(values),
            "offset": list(range(self.offset, self.offset + len(values))),
            "timestamp": [BASE + dt.timedelta(milliseconds=self.offset + i) for i in range(len(values))],
            "timestampType": [0] * len(values),
        }
        self.offset += len(values)
        path = os.path.join(self.dir, f"batch-{self.n:04d}.parquet")
        pq.write_table(pa.Table.from_pydict(rows, schema=SCHEMA), path)
        mtime = 1_700_000_000 + self.n
        os.utime(path, (mtime, mtime))
        self.n += 1


FOUR_BATCHES = [
    [message("A", 1, 1), message("A", 1, 2)],
    [message("A", 1, 3), message("B", 60, 4)],
    [message("B", 61, 5)],
    [message("A", 1, 6), message("B", 62, 7)],
]


def counts_by_key(df) -> dict:
    return {(r.username, int((r.edit_time - BASE).total_seconds())): r.edit_count for r in df.collect()}


def test_a_compacted_log_reads_the_same(spark, tmp_path):
    log, keys = str(tmp_path / "log"), ["username", "edit_time"]
    written = [("A", 0, 1), ("B", 0, 2), ("A", 0, None), ("B", 1, 4), ("A", 1, 5), ("C", 0, 6), ("A", 0, 7)]

    def rows(batch_id):
        user, second, n = written[batch_id]
        return spark.createDataFrame([(user, BASE + dt.timedelta(seconds=second), n)], jobs.USER_SECOND_SCHEMA)

    def table():
        return sorted(map(str, jobs.read_latest(spark, log, keys, jobs.USER_SECOND_SCHEMA).collect()))

    def held():
        found = files.read_compacted(spark, log, jobs.USER_SECOND_SCHEMA).collect()
        return sorted((r.batch_id, r.username, r.edit_count, r.snapshot) for r in found)

    for batch_id in range(5):
        files.write_batch(rows(batch_id), log, batch_id)
    before = table()
    files.compact_batches(spark, log, keys, jobs.USER_SECOND_SCHEMA, keep=5)
    assert len(held()) == 5 and not any(r[3] for r in held())
    # A snapshot without the mark of a finished write is what a stopped job leaves.
    rows(0).withColumn("batch_id", F.lit(0).cast("bigint")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log}/_snapshots/upto=3-stopped")
    assert len(held()) == 5
    files.compact_batches(spark, log, keys, jobs.USER_SECOND_SCHEMA, keep=2)
    compacted = [(1, "B", 2, True), (2, "A", None, True), (3, "B", 4, False), (4, "A", 5, False)]
    assert table() == before and held() == compacted
    files.compact_batches(spark, log, keys, jobs.USER_SECOND_SCHEMA, keep=2)
    assert held() == compacted
    for batch_id in (5, 6):
        files.write_batch(rows(batch_id), log, batch_id)
    after = table()
    files.compact_batches(spark, log, keys, jobs.USER_SECOND_SCHEMA, keep=1)
    assert table() == after
    assert held() == [(1, "B", 2, True), (2, "A", None, True), (3, "B", 4, True), (4, "A", 5, True), (5, "C", 6, True), (6, "A", 7, False)]


def test_reading_a_long_log_takes_more_tasks_and_gives_the_same_rows(spark, tmp_path, monkeypatch):
    log = str(tmp_path / "log")
    for batch_id in range(2):
        counts = spark.range(60).selectExpr("concat('user', id) AS username", f"id + {batch_id} AS edit_count")
        files.write_batch(counts, log, batch_id)
    short = jobs.read_latest(spark, log, ["username"], jobs.USER_SCHEMA)
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 10)
    long = jobs.read_latest(spark, log, ["username"], jobs.USER_SCHEMA)
    assert long.rdd.getNumPartitions() == 12
    assert sorted(long.collect()) == sorted(short.collect()) == sorted((f"user{i}", i + 1) for i in range(60))
