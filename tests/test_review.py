"""Revision details, denylist matches, burst cases and the live dashboard on small inputs with worked results.

All lines, names and messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from test_streaming import BASE, Staging, message

from editpulse import live
from editpulse.operators import details, edits, review
from editpulse.plans import serving
from editpulse.session import STREAM_SETTINGS


def dump_lines(spark, values, file_name="d.txt"):
    return spark.createDataFrame([(file_name, i, v) for i, v in enumerate(values, 1)], "file_name string, line_no bigint, value string")


def edit(rev, user, second=0, article=1):
    return f"REVISION {article} {rev} Title 2024-01-01T00:00:{second:02d}Z {user} 5"


def test_details_belong_to_the_nearest_revision_line_above(spark):
    values = [
        "COMMENT of nobody",
        edit(1, "Ann"), "COMMENT  first one ", "COMMENT second", "MINOR 1", "TEXTDATA 120",
        edit(2, "Bo"), "MINOR 2", "TEXTDATA 9x", "comment lower case",
        "  revision broken", "COMMENT lost", "MINOR 0",
        edit(3, "Cem"), "", "MAIN x", "MINOR 0", "COMMENT ",
    ]
    want = [(2, 1, "Ann", " first one ", True, 120), (7, 2, "Bo", None, None, None), (14, 3, "Cem", "", False, None)]
    for bucket_lines in (1, 3, 100):
        got = details.revision_details(dump_lines(spark, values), bucket_lines).drop("file_name").collect()
        assert sorted(map(tuple, got)) == want


def test_denylist_matches(spark):
    users = ["Ann", "ann", "ann", "Zoë", "Bo", "Cem", "cem"]
    lines = dump_lines(spark, [edit(i, u) for i, u in enumerate(users)])
    listed = spark.createDataFrame([(u,) for u in ("Ann", "Ann", " ANN ", "zoë", "CEM", "Dee", None)], "username string")
    got = {r.username: tuple(r)[1:] for r in review.check_denylist(edits.typed_edit_events(lines), listed).collect()}
    assert got == {
        "Ann": ("exact", "Ann", 1, 2), " ANN ": ("near", "ann", 2, 2), "zoë": ("near", "Zoë", 1, 1),
        "CEM": ("near", "Cem", 1, 2), "Dee": ("none", None, 0, 0), None: ("none", None, 0, 0),
    }


def test_cases_tell_repeated_lines_from_busy_editors(spark):
    busy = [edit(i, "Ann", second=i // 3, article=1 + i % 2) for i in range(6)]
    lines = dump_lines(spark, busy + [edit(50, "Bo", second=9)] * 3 + [edit(60, "Ann", second=30), edit(61, "Cem")])
    listed = spark.createDataFrame([("Bo",), ("Bo",), ("ann",)], "username string")
    before = spark.createDataFrame([("Ann", 3), ("Ann", 2), ("Ann", None)], "username string, editcount int")
    got = review.review_cases(edits.typed_edit_events(lines), listed, before, threshold=2).orderBy("username").collect()
    start = dt.datetime(2024, 1, 1)
    assert [tuple(r) for r in got] == [
        ("Ann", start, start + dt.timedelta(seconds=1), 6, 6, 2, 1, 7, False, 1),
        ("Bo", start + dt.timedelta(seconds=9), start + dt.timedelta(seconds=9), 3, 1, 1, 1, 3, True, 0),
    ]


def test_live_job_from_the_command_line_keeps_the_panels_current(spark, tmp_path):
    staging, out = Staging(), str(tmp_path / "serving")
    kept = {key: spark.conf.get(key, None) for key in STREAM_SETTINGS}
    command = [out, "--folder", staging.dir, "--threshold", "2", "--once", "--conf", "spark.sql.shuffle.partitions=2"]
    try:
        staging.add([message("A", 1, 1), message("A", 1, 2)])
        live.main(command)
        staging.add([message("B", 60, 3)])
        staging.add([message("A", 1, 4), message("A", 0, 5), b"no edit"])
        live.main(command)
        got = serving.live_dashboard(spark, out).orderBy("panel", "position").collect()
    finally:
        for key, value in kept.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    found = [(r.panel, r.position, int((r.edit_time - BASE).total_seconds()), r.username, r.edit_count) for r in got]
    assert found == [
        ("flags", 1, 1, "A", 3),
        ("throughput", 1, 60, None, 1), ("throughput", 2, 1, None, 3), ("throughput", 3, 0, None, 1),
        ("user", 1, 1, "A", 3), ("user", 2, 0, "A", 1),
    ]
