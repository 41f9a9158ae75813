"""Parsing, validation and counting on a small hand-written log with malformed and repeated lines."""

from __future__ import annotations

import datetime as dt

import pytest

from editpulse.operators import activity, edits

# A made-up dump: valid lines, repeats, an anonymous editor, names that start with "ip", a
# non-revision line, a blank line and malformed revision lines.
HAND_LOG = [
    "REVISION 1 101 Alpha 2024-01-01T00:00:01Z Ann 7",
    "REVISION 1 102 Alpha 2024-01-01T00:00:01Z Ann 7",
    "REVISION 2 103 Beta 2024-01-01T00:00:01Z Ann 7",
    "COMMENT not a REVISION line",
    "REVISION 2 104 Beta 2024-01-01T00:00:01Z ip:example.org ip:example.org",
    "REVISION 3 105 Café 2024-01-01T00:00:02Z Zoë 8",
    "REVISION 3 105 Café 2024-01-01T00:00:02Z Zoë 8",
    "REVISION 1 106 Alpha 2024-01-01T00:00:04Z ipso 9",
    "REVISION 1 107 Alpha 2024-01-01T00:00:04Z IPman 10",
    "",
    "REVISION 4 108 Short",
    "REVISION 4 109 Two Words 2024-01-01T00:00:05Z Ann 7",
    "REVISION 4 110 Gamma not-a-time Ann 7",
    "revision 4 111 Gamma 2024-01-01T00:00:05Z Ann 7",
]


@pytest.fixture(scope="module")
def hand_lines(spark):
    rows = [("hand.txt", i + 1, v) for i, v in enumerate(HAND_LOG)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_revision_line_filter_is_case_sensitive_prefix(hand_lines):
    assert edits.revision_lines(hand_lines).count() == 11


def test_typed_edits_and_rejects(hand_lines):
    ev = edits.typed_edit_events(hand_lines)
    assert ev.count() == 8
    anon = ev.filter("rev_id = 104").first()
    assert anon.user_id is None and anon.username == "ip:example.org"
    reasons = {r.line_no: r.reason for r in edits.quarantine_bad_lines(hand_lines).collect()}
    assert reasons == {11: "tokens", 12: "tokens", 13: "edit_ts"}


def test_registered_filter_prefix(hand_lines):
    ev = edits.typed_edit_events(hand_lines)
    assert edits.filter_registered(ev, "ip").count() == 6
    assert edits.filter_registered(ev, "ip:").count() == 7
    assert edits.filter_registered(ev, "ip").filter("username = 'IPman'").count() == 1


def test_counts_per_user_second_and_threshold(hand_lines):
    counts = activity.user_edits_by_edit_time(edits.typed_edit_events(hand_lines))
    got = {r.username: r.edit_count for r in counts.collect()}
    assert got == {"Ann": 3, "Zoë": 2, "ip:example.org": 1, "ipso": 1, "IPman": 1}
    assert [r.username for r in activity.flag_bursts(counts, 2).collect()] == ["Ann"]
    assert activity.flag_bursts(counts, 3).count() == 0
    assert activity.flag_bursts(counts, None).count() == 5


def test_totals_per_second_have_no_empty_seconds(hand_lines):
    totals = activity.edits_per_edit_second(edits.typed_edit_events(hand_lines))
    got = sorted((r.edit_time.second, r.edit_count) for r in totals.collect())
    assert got == [(1, 4), (2, 2), (4, 2)]


def test_strict_threshold_at_one_hundred(spark):
    lines = [("f", i, f"REVISION 1 {i} A 2024-01-01T00:00:01Z Bot100 1") for i in range(100)]
    lines += [("f", 1000 + i, f"REVISION 1 {1000 + i} A 2024-01-01T00:00:01Z Bot101 1") for i in range(101)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    flags = activity.flag_bursts(activity.user_edits_by_edit_time(edits.typed_edit_events(df)))
    assert [(r.username, r.edit_count) for r in flags.collect()] == [("Bot101", 101)]


@pytest.mark.parametrize(
    "line,reason",
    [
        ("REVISION 1 2 T 2024-01-01T00:00:01Z u 3\r", None),
        ("REVISION 1 2 T 2024-02-30T00:00:01Z u 3", "edit_ts"),
        ("REVISION 1 2 T 2024-01-01 00:00:01 u 3", "tokens"),
        ("REVISIONS 1 2 T 2024-01-01T00:00:01Z u 3", "tag"),
        ("REVISION +1 2 T 2024-01-01T00:00:01Z u 3", "article_id"),
        ("REVISION 1 99999999999999999999 T 2024-01-01T00:00:01Z u 3", "rev_id"),
        ("REVISION  1 2 T 2024-01-01T00:00:01Z u 3", "tokens"),
        ("REVISION 1 2 T 2024-01-01T00:00:01Z\r u 3", "edit_ts"),
        ("REVISION 1 2 Zoë_Kandor 2024-01-31T23:59:59Z Zoë 3", None),
    ],
)
def test_rejection_rules_in_order(spark, line, reason):
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, value string")
    got = edits.classify_lines(df).first()
    assert got.reason == reason


def test_carriage_return_user_id_is_null(spark):
    df = spark.createDataFrame(
        [("f", 1, "REVISION 1 2 T 2024-01-01T00:00:01Z u 3\r")], "file_name string, line_no bigint, value string"
    )
    row = edits.typed_edit_events(df).first()
    assert row.user_id is None and row.edit_ts == dt.datetime(2024, 1, 1, 0, 0, 1)


def test_unicode_forms_are_distinct_users(spark):
    composed, decomposed = "Zo\u00eb_Kandor", "Zoe\u0308_Kandor"
    lines = [
        ("f", 1, f"REVISION 1 1 A 2024-01-01T00:00:01Z {composed} 1"),
        ("f", 2, f"REVISION 1 2 A 2024-01-01T00:00:01Z {decomposed} 2"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    counts = activity.user_edits_by_edit_time(edits.typed_edit_events(df))
    assert counts.count() == 2


def test_message_parsing_with_and_without_line_feed(spark):
    base = "REVISION 69 1 Article_69 2024-01-01T00:00:00Z User_8 8"
    rows = [
        (0, 0, (base + "\n 2024-02-01 23:57:00").encode()),
        (0, 1, (base + " 2024-02-01 23:57:00").encode()),
        (0, 2, None),
        (0, 3, b"\xff\xfe not text"),
        (0, 4, (base + "\n 2024-02-30 23:57:00").encode()),
        (0, 5, b"COMMENT hello 1 2 3 4 5 6 7"),
    ]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    parsed = edits.parse_stream_messages(df).collect()
    assert [r.offset for r in parsed] == [0, 1]
    assert all(r.ingest_ts == dt.datetime(2024, 2, 1, 23, 57) for r in parsed)
    reasons = {r.offset: r.reason for r in edits.quarantine_bad_messages(df).collect()}
    assert reasons == {2: "null", 3: "utf8", 4: "ingest_ts", 5: "tag"}


def test_token_counts_sum_to_spaces_plus_lines(hand_lines):
    tokens = activity.token_counts(hand_lines)
    total = sum(r.n for r in tokens.collect())
    rev = [v for v in HAND_LOG if v.startswith("REVISION")]
    assert total == sum(v.count(" ") for v in rev) + len(rev)


def test_user_and_time_counts_sum_to_twice_edits(hand_lines):
    ev = edits.typed_edit_events(hand_lines)
    got = activity.user_and_time_counts(ev)
    assert sum(r.n for r in got.collect()) == 2 * ev.count()
    assert {r.key: r.n for r in got.collect()}["2024-01-01 00:00:01"] == 4


def test_revision_conflicts_ignore_exact_repeats(spark):
    lines = [
        ("a", 1, "REVISION 1 7 Old 2024-01-01T00:00:01Z U 1"),
        ("a", 2, "REVISION 1 7 Old 2024-01-01T00:00:01Z U 1"),
        ("b", 1, "REVISION 1 7 New 2024-01-01T00:00:01Z U 1"),
        ("b", 2, "REVISION 1 8 Same 2024-01-01T00:00:01Z U 1"),
        ("b", 3, "REVISION 1 8 Same 2024-01-01T00:00:01Z U 1"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    ev = edits.typed_edit_events(df)
    got = [(r.rev_id, r.versions, r.lines) for r in edits.revision_conflicts(ev).collect()]
    assert got == [(7, 2, 3)]
    latest = {r.rev_id: r.article_title for r in edits.latest_per_revision(ev).collect()}
    assert latest == {7: "New", 8: "Same"}


def test_burst_episodes_split_on_gaps(spark):
    base = dt.datetime(2024, 1, 1)
    secs = [0, 1, 2, 5, 6, 9]
    rows = [("Bot", base + dt.timedelta(seconds=s), 200 + s) for s in secs] + [("Other", base, 150)]
    flags = spark.createDataFrame(rows, "username string, edit_time timestamp, edit_count bigint")
    got = sorted((r.username, r.start_time.second, r.end_time.second, r.seconds, r.edits)
                 for r in activity.burst_episodes(flags).collect())
    assert got == [("Bot", 0, 2, 3, 603), ("Bot", 5, 6, 2, 411), ("Bot", 9, 9, 1, 209), ("Other", 0, 0, 1, 150)]


def test_threshold_for_budget_brute_force(spark):
    values = [1, 1, 1, 2, 2, 3, 5, 5, 8, 13, 13, 13, 40]
    df = spark.createDataFrame([(v,) for v in values], "edit_count bigint")
    for budget in range(0, len(values) + 2):
        want = next(t for t in range(0, 100) if sum(v > t for v in values) <= budget)
        got = activity.threshold_for_flag_budget(df, budget).first()
        assert (got.threshold, got.flagged) == (want, sum(v > want for v in values)), budget


def test_zscore_never_flags_constant_users(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("Flat", base + dt.timedelta(seconds=i), 3) for i in range(20)]
    rows += [("Spiky", base + dt.timedelta(seconds=i), 1) for i in range(30)] + [("Spiky", base + dt.timedelta(seconds=99), 50)]
    df = spark.createDataFrame(rows, "username string, edit_time timestamp, edit_count bigint")
    got = [(r.username, r.edit_count) for r in activity.user_rate_zscore_flags(df).collect()]
    assert got == [("Spiky", 50)]


def brute_force_runs(points, gap):
    """Runs of each user's sorted seconds where neighbours are at most ``gap`` apart."""
    out, by_user = [], {}
    for user, t, w in points:
        by_user.setdefault(user, []).append((t, w))
    for user, pts in by_user.items():
        pts.sort()
        run = [pts[0]]
        for t, w in pts[1:]:
            if t - run[-1][0] <= gap:
                run.append((t, w))
            else:
                out.append((user, run[0][0], run[-1][0], len(run), sum(x for _, x in run)))
                run = [(t, w)]
        out.append((user, run[0][0], run[-1][0], len(run), sum(x for _, x in run)))
    return sorted(out)


@pytest.mark.parametrize("gap,bucket", [(1, 1), (1, 5), (3, 7), (10, 10), (10, 60)])
def test_merge_runs_matches_brute_force_across_buckets(spark, gap, bucket):
    import random

    rnd = random.Random(gap * 100 + bucket)
    points = set()
    for user in ("bot", "person", "Zoë"):
        t = 0
        for _ in range(300 if user == "bot" else 40):
            t += rnd.choice([1, 1, 1, 2, 3, gap, gap + 1, 25])
            points.add((user, t))
    rows = [(u, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=t), rnd.randint(1, 9)) for u, t in sorted(points)]
    df = spark.createDataFrame(rows, "username string, edit_time timestamp, edit_count bigint")
    got = sorted(
        (r.username, int((r.start_time - dt.datetime(2024, 1, 1)).total_seconds()),
         int((r.end_time - dt.datetime(2024, 1, 1)).total_seconds()), r.seconds, r.edits)
        for r in activity.merge_runs(df, gap, bucket).collect()
    )
    want = brute_force_runs([(u, int((t - dt.datetime(2024, 1, 1)).total_seconds()), w) for u, t, w in rows], gap)
    assert got == want
