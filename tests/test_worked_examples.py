"""Row-level operators and reports on small inputs with worked results, with ties and repeated lines.

All lines and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from editpulse.operators import activity, edits
from editpulse.plans import serving

LINES = [
    ("a", 1, "REVISION 1 30 Alpha 2024-01-01T00:00:01Z Ann 7"),
    ("a", 2, "REVISION 1 30 Alpha 2024-01-01T00:00:01Z Ann 7"),
    ("a", 3, "REVISION 1 30 Moved 2024-01-01T00:00:01Z ann 7"),
    ("a", 4, "COMMENT REVISION 1 30"),
    ("b", 1, "REVISION 2 10 Two Words 2024-01-01T00:00:02Z Bo 8"),
    ("b", 2, "REVISION 2 20 Beta 2024-01-01T00:00:02Z Bo 8\r"),
    ("b", 3, "REVISION 2 20"),
    ("A", 9, "REVISION 3 20 Beta 2024-01-01T00:00:02Z ip:1 ip:1"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, value string")


@pytest.fixture(scope="module")
def events(lines):
    return edits.typed_edit_events(lines)


def keys(df):
    return [(r.file_name, r.line_no) for r in df.collect()]


def test_edit_log_takes_the_first_seven_tokens_unchecked(lines):
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in edits.edit_log_table(lines).collect()}
    assert len(got) == 7 and ("a", 4) not in got
    assert got["b", 1] == ("REVISION", "2", "10", "Two", "Words", "2024-01-01T00:00:02Z", "Bo")
    assert got["b", 2][-1] == "8\r" and got["b", 3] == ("REVISION", "2", "20", None, None, None, None)


def test_revision_articles_are_distinct(events):
    assert sorted(map(tuple, edits.revision_articles(events).collect())) == [(20, 2, "Beta"), (20, 3, "Beta"), (30, 1, "Alpha"), (30, 1, "Moved")]


def test_denylist_drops_exact_names_only(spark, events):
    listed = spark.createDataFrame([("Ann",), ("Ann",), (" Bo",), (None,)], "username string")
    assert sorted(keys(edits.filter_denylist(events, listed))) == [("A", 9), ("a", 3), ("b", 2)]


def test_lookup_of_one_revision_keeps_repeated_lines(events):
    assert sorted(keys(edits.lookup_revision(events, 30))) == [("a", 1), ("a", 2), ("a", 3)]
    assert keys(edits.lookup_revision(events, 10)) == []
    assert [r.rev_id for r in edits.most_repeated_revision(events.filter("username <> 'ann'")).collect()] == [20]


def test_preview_goes_by_revision_then_file_then_line(events):
    assert keys(edits.preview_edits(events, 4)) == [("A", 9), ("b", 2), ("a", 1), ("a", 2)]


def test_average_is_per_active_second(spark):
    second = dt.datetime(2024, 1, 1)
    counts = [("Ann", second, 5), ("Ann", second + dt.timedelta(hours=1), 2), ("Bo", second, 1)]
    per_second = spark.createDataFrame(counts, "username string, edit_time timestamp, edit_count long")
    assert sorted(map(tuple, activity.user_avg_activity(per_second).collect())) == [("Ann", 7, 2, 3.5), ("Bo", 1, 1, 1.0)]


def test_history_of_flagged_users_follows_the_last_write(spark, tmp_path):
    writes = [
        ("Ann", "t1", 101, 1), ("Ann", "t2", 3, 1), ("Ann", "t2", 4, 2), ("Ann", "t2", 4, 2),
        # Written over with a lower count, so no longer flagged.
        ("Bo", "t1", 500, 1), ("Bo", "t1", 100, 2), ("ann", "t1", 100, 1), ("Cem", "t1", None, 3),
    ]
    spark.createDataFrame(writes, "username string, edit_time string, edit_count long, batch_id long").write.parquet(f"{tmp_path}/user_second_writes.parquet")
    assert sorted(map(tuple, serving.flagged_user_history(spark, str(tmp_path)).collect())) == [("Ann", "t1", 101), ("Ann", "t2", 4)]
