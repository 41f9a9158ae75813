"""Edit wars, undone work, repaired lines and possible block evaders, against plain Python and worked examples.

All lines and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from editpulse.operators import articles, details, edits, review
from editpulse.plans import dump

START = dt.datetime(2024, 1, 1)
REVISIONS = "article_id long, rev_id long, edit_ts timestamp, username string"


def turns_of(rows):
    """Turns of each article as lists of (edit_ts, rev_id, username)."""
    by_article = defaultdict(list)
    for article, rev, ts, user in rows:
        by_article[article].append((ts, rev, user))
    return {a: [list(g) for _, g in groupby(sorted(r), key=lambda x: x[2])] for a, r in by_article.items()}


def expected_wars(rows, min_turns):
    out = []
    for article, turns in turns_of(rows).items():
        users, start = [t[0][2] for t in turns], 0
        while start < len(turns) - 1:
            end = start + 1
            while end + 1 < len(turns) and users[end + 1] == users[end - 1]:
                end += 1
            if end - start + 1 >= min_turns:
                war = turns[start : end + 1]
                out.append((article, war[0][0][1], users[start], users[start + 1], len(war), sum(map(len, war)), war[0][0][0], war[-1][-1][0]))
            start = end
    return sorted(out)


def expected_reverts(rows, reverts):
    found = {user: [0, 0, set(), 0] for *_, user in rows}
    for _, rev, _, user in rows:
        found[user][0] += 1
        found[user][3] += rev in reverts
    for turns in turns_of(rows).values():
        for before, turn in zip(turns, turns[1:]):
            if turn[0][1] in reverts:
                found[before[0][2]][1] += len(before)
                found[before[0][2]][2].add(turn[0][2])
    return sorted((user, n, undone, len(by), own) for user, (n, undone, by, own) in found.items())


def revisions(seed, n=400):
    chance = random.Random(seed)
    times = [START + dt.timedelta(seconds=chance.randrange(200)) for _ in range(n)]
    return [(chance.choice([1, 1, 1, 2, 3]), rev, ts, chance.choice("AAABBc")) for rev, ts in enumerate(times)]


@pytest.mark.parametrize("seed, stretch, min_turns", [(0, 1, 3), (1, 7, 4), (2, 10_000, 4)])
def test_wars_equal_a_walk_through_each_article(spark, seed, stretch, min_turns):
    rows = revisions(seed)
    turns = articles.article_turns(spark.createDataFrame(rows, REVISIONS), stretch_seconds=stretch)
    got = sorted(map(tuple, articles.edit_wars(turns, min_turns, stretch_turns=stretch).collect()))
    assert got and got == expected_wars(rows, min_turns)


def test_two_wars_may_share_a_turn(spark):
    rows = [(1, rev, START + dt.timedelta(seconds=rev), user) for rev, user in enumerate("ABABCBC")]
    got = articles.edit_wars(articles.article_turns(spark.createDataFrame(rows, REVISIONS))).collect()
    assert sorted((r.first_rev_id, r.first_user, r.second_user, r.turns) for r in got) == [(0, "A", "B", 4), (3, "B", "C", 4)]
    with pytest.raises(ValueError):
        articles.edit_wars(spark.createDataFrame([], REVISIONS), min_turns=2)


@pytest.mark.parametrize("stretch", [1, 50, 10_000])
def test_undone_work_equals_a_walk_through_each_article(spark, stretch):
    rows = revisions(5)
    reverts = set(random.Random(6).sample(range(400), 90))
    marked = spark.createDataFrame([(r,) for r in reverts] * 2, "rev_id long")
    got = articles.reverted_editors(spark.createDataFrame(rows, REVISIONS), marked, stretch).collect()
    assert sorted(map(tuple, got)) == expected_reverts(rows, reverts)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_stored_dumps_give_the_same_as_plain_python(spark, data_set):
    lines = spark.read.parquet(f"{tables_dir(data_set)}/dump_lines.parquet")
    latest = edits.latest_per_revision(edits.typed_edit_events(lines)).select("article_id", "rev_id", "edit_ts", "username")
    rows = [tuple(r) for r in latest.collect()]
    assert sorted(map(tuple, dump.edit_wars(spark, tables_dir(data_set), 3).collect())) == expected_wars(rows, 3)
    comments = details.revision_details(lines).collect()
    reverts = {r.rev_id for r in comments if "revert" in (r.comment or "").lower()}
    assert reverts
    assert sorted(map(tuple, dump.reverted_editors(spark, tables_dir(data_set)).collect())) == expected_reverts(rows, reverts)


def test_possible_block_evaders(spark):
    edited = {"Bad": [1, 2, 3], "Same": [1, 2, 3], "Half": [1, 2], "More": [1, 2, 3, 4, 5, 6], "One": [3], "bad": [2, 3], "Listed2": [1, 2, 3]}
    rows = [(u, a) for u, found in edited.items() for a in found] * 2
    listed = spark.createDataFrame([("Bad",), ("Bad",), ("Listed2",), ("Nobody",), (None,)], "username string")
    got = review.find_block_evaders(spark.createDataFrame(rows, "username string, article_id long"), listed, top=3).collect()
    for user in ("Bad", "Listed2"):
        found = sorted((r.position, r.suspect, r.shared_articles, round(r.similarity, 3)) for r in got if r.username == user)
        assert found == [(1, "Same", 3, 1.0), (2, "Half", 2, 0.667), (3, "bad", 2, 0.667)]
    assert {r.username for r in got} == {"Bad", "Listed2"}


def test_possible_block_evaders_equal_all_pairs_and_spread_over_tasks(spark, monkeypatch):
    chance = random.Random(5)
    edited = {f"u{i}": {0} | {min(int(chance.paretovariate(0.6)), 60) for _ in range(chance.randint(1, 30))} for i in range(300)}
    listed = [f"u{i}" for i in range(0, 300, 12)]
    expected = set()
    for user in listed:
        alike = [(-len(own & edited[user]) / len(own | edited[user]), u) for u, own in edited.items() if u not in listed and len(own & edited[user]) > 1]
        expected |= {(user, u, at + 1) for at, (_, u) in enumerate(sorted(alike)[:4])}
    monkeypatch.setattr(review, "PAIRS_PER_PART", 100)
    rows = spark.createDataFrame([(u, a) for u, own in edited.items() for a in own], "username string, article_id long")
    got = review.find_block_evaders(rows, spark.createDataFrame([(u,) for u in listed], "username string"), top=4)
    assert {(r.username, r.suspect, r.position) for r in got.collect()} == expected

    suspects = spark.range(200).selectExpr("7L AS article_id", "string(id) AS suspect", "2L AS articles")
    blocked = spark.range(5).selectExpr("7L AS article_id", "string(-id) AS username", "2L AS own_articles", "0.0D AS least")
    pairs = review._pairs_on_articles(suspects, blocked)
    assert pairs.count() == 1000 and pairs.select(F.spark_partition_id()).distinct().count() > 1


def test_repaired_lines(spark):
    good = {
        "REVISION 1 2 Two Words 2024-01-01T00:00:05Z Ann 7": ("Two_Words", "Ann", 7),
        "  revision  1 2  Title 2024-01-01T00:00:05Z Ann x ": ("Title", "Ann", None),
        "Revision 1 2 A  b c 2024-01-01 00:00:05 ip:1 ip:1": ("A_b_c", "ip:1", None),
        "REVISION 1 2 Title 2024-01-01 00:00:05 Ann 7\r": ("Title", "Ann", None),
        "REVISION 1 2 2024-01-01T00:00:05Z 2024-01-01T00:00:05Z Ann 7 ": ("2024-01-01T00:00:05Z", "Ann", 7),
    }
    bad = [
        "REVISION 1 2 2024-01-01T00:00:05Z Ann 7", "REVISION 1 2 2024-01-01 00:00:05 Ann 7", "REVISIONS 1 2 T 2024-01-01T00:00:05Z Ann 7",
        "REVISION x 2 T 2024-01-01T00:00:05Z Ann 7", "REVISION 1 2 T 2024-13-01T00:00:05Z Ann 7", "REVISION", "revision 1", "REVISION 1 2 T Ann 7",
    ]
    valid = ["REVISION 1 2 Title 2024-01-01T00:00:05Z Ann 7", "COMMENT revision 1 2", "", "\tREVISION 1 2 T 2024-01-01T00:00:05Z Ann 7"]
    lines = spark.createDataFrame([("d", i, v) for i, v in enumerate([*good, *bad, *valid])], "file_name string, line_no long, value string")
    got = edits.repair_lines(lines).collect()
    assert {r.value: (r.article_title, r.username, r.user_id) for r in got if r.repaired} == good
    assert {r.edit_ts for r in got if r.repaired} == {START + dt.timedelta(seconds=5)}
    assert sorted(r.value for r in got if not r.repaired) == sorted(bad)
