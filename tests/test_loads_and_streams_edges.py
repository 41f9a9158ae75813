"""Loads from text files, loads that store nothing, and messages at the edge of being late."""

from __future__ import annotations

import bz2
import datetime as dt
import gzip
import os

import pytest

from editpulse.operators import activity
from editpulse.streaming import jobs

LINE = "REVISION 8 {} Some_Title 2024-01-31T03:57:09Z {} {}"


@pytest.mark.parametrize("years", [(1500, 2400), (2024, 2300)])
def test_peak_second_in_distant_years(spark, years):
    rows = [("a", dt.datetime(years[0], 1, 2), 1), ("a", dt.datetime(years[1], 1, 2), 2), ("a", dt.datetime(years[1], 1, 3), 2)]
    counts = spark.createDataFrame(rows, "username string, edit_time timestamp, edit_count bigint")
    peak = activity.user_peak_second(counts).selectExpr("string(peak_time) AS t", "peak_count").first()
    assert (peak.t[:10], peak.peak_count) == (f"{years[1]}-01-02", 2)


def test_messages_exactly_the_delay_behind_are_counted(spark, tmp_path):
    """B is sent 10 s before the newest message of the first batch, and the delay is 10 s."""
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"

    def send(batch, messages):
        rows = []
        for i, (user, second) in enumerate(messages):
            stamp = (dt.datetime(2024, 3, 1) + dt.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S")
            value = f"{LINE.format(i + 1, user, 5)}\n {stamp}".encode()
            rows.append((None, value, "edits", 0, batch * 10 + i, dt.datetime(2024, 3, 1), 0))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    def stream():
        return spark.readStream.schema(schema).parquet(str(tmp_path / "in"))

    now = {"availableNow": True}
    for batch in ([("A", 100), ("A", 100)], [("B", 90), ("C", 100)]):
        send(len(batch), batch)
        out = str(tmp_path)
        done = {
            "users": jobs.run_counts(jobs.running_user_second_counts(stream()), "edge_users", f"{out}/users", now).await_done(),
            "seconds": jobs.run_counts(jobs.running_second_counts(stream()), "edge_seconds", f"{out}/seconds", now).await_done(),
            "flags": jobs.run_burst_flags(stream(), f"{out}/flags", 0, trigger=now, name="edge_flags").await_done(),
            "fanout": jobs.run_count_fanout(stream(), f"{out}/fanout", 0, trigger=now, name="edge_fanout").await_done(),
        }
    logs = [done["users"].outputs["table"], done["flags"].outputs["flags"], done["fanout"].outputs["user_seconds"]]
    for log in logs:
        assert {(r.username, r.edit_count) for r in jobs.read_latest(spark, log, ["username", "edit_time"]).collect()} == {("A", 2), ("B", 1), ("C", 1)}
    for log in (done["seconds"].outputs["table"], done["fanout"].outputs["totals"]):
        assert sorted(r.edit_count for r in jobs.read_latest(spark, log, ["edit_time"]).collect()) == [1, 3]
