"""Who edits an article after whom: turns, edit wars and undone work.

Edits of an article are put in order of ``edit_ts``, then ``rev_id``. A busy article may hold a large share
of all edits, so no window spans an article's whole history: edits are ordered within short stretches of
time, and only one row for each stretch is ordered per article.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.operators import activity

STRETCH_SECONDS = 3600
STRETCH_TURNS = 100_000


def article_turns(revisions: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Neighbouring edits of an article by one user as one row each, numbered in ``turn`` from 0.

    ``revisions`` has one row per ``rev_id``. Returns ``article_id, turn, username, edits, first_rev_id, start_time,
    end_time``. A stretch whose first user is the last one of the stretch before goes on with that turn.
    """
    rows = revisions.select("article_id", "edit_ts", "rev_id", "username")
    rows = rows.withColumn("stretch", F.floor(F.unix_seconds("edit_ts") / stretch_seconds))
    here = Window.partitionBy("article_id", "stretch").orderBy("edit_ts", "rev_id")
    changes = F.when(F.col("username") == F.lag("username").over(here), 0).otherwise(1)
    rows = rows.withColumn("changes", changes).withColumn("k", F.sum("changes").over(here) - 1)

    ends = rows.groupBy("article_id", "stretch").agg(
        F.max(F.when(F.col("k") == 0, F.col("username"))).alias("first_user"),
        F.max_by("username", "k").alias("last_user"),
        (F.max("k") + 1).alias("turns"),
    )
    by_time = Window.partitionBy("article_id").orderBy("stretch")
    goes_on = F.when(F.col("first_user") == F.lag("last_user").over(by_time), 1).otherwise(0)
    before = F.sum(F.col("turns") - F.col("goes_on")).over(by_time) - F.col("turns")
    placed = ends.withColumn("goes_on", goes_on).select("article_id", "stretch", before.alias("before"))

    numbered = rows.join(placed, ["article_id", "stretch"]).withColumn("turn", F.col("k") + F.col("before"))
    return numbered.groupBy("article_id", "turn").agg(
        F.first("username").alias("username"),
        F.count(F.lit(1)).alias("edits"),
        F.min_by("rev_id", F.struct("edit_ts", "rev_id")).alias("first_rev_id"),
        F.min("edit_ts").alias("start_time"),
        F.max("edit_ts").alias("end_time"),
    )


def edit_wars(turns: DataFrame, min_turns: int = 4, stretch_turns: int = STRETCH_TURNS) -> DataFrame:
    """Longest runs of at least ``min_turns`` (3 or more) turns of an article in which two users alternate.

    ``turns`` are those of :func:`article_turns`. A turn carries a war on if its user also made the turn before
    the last; runs of such turns, with the two turns before them, are the wars.
    """
    if min_turns < 3:
        raise ValueError("min_turns must be at least 3")
    two_later = turns.select("article_id", (F.col("turn") + 2).alias("turn"), "username")
    carried_on = turns.join(two_later, ["article_id", "turn", "username"])
    points = carried_on.select("article_id", F.col("turn").alias("t"), F.col("edits").alias("w"))
    runs = activity.merge_positions(points, "article_id", gap=1, bucket=stretch_turns)
    wars = runs.filter(F.col("n") + 2 >= min_turns).select("article_id", (F.col("s") - 2).alias("first"), F.col("e").alias("last"), "n", "w")

    # The first two turns, which no run includes, and the last one, for its end.
    ends = wars.select("*", F.explode(F.array(F.col("first"), F.col("first") + 1, F.col("last"))).alias("turn"))
    ends = ends.join(turns, ["article_id", "turn"])
    at_first, at_second = F.col("turn") == F.col("first"), F.col("turn") == F.col("first") + 1
    return (
        ends.groupBy("article_id", "first", "n", "w")
        .agg(
            F.max(F.when(at_first, F.col("first_rev_id"))).alias("first_rev_id"),
            F.max(F.when(at_first, F.col("username"))).alias("first_user"),
            F.max(F.when(at_second, F.col("username"))).alias("second_user"),
            F.sum(F.when(at_first | at_second, F.col("edits"))).alias("more"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
        )
        .select(
            "article_id", "first_rev_id", "first_user", "second_user", (F.col("n") + 2).alias("turns"),
            (F.col("w") + F.col("more")).alias("edits"), "start_time", "end_time",
        )
    )


def reverted_editors(revisions: DataFrame, reverts: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Per user: revisions, how many of them others undid, how many others did, and how many are reverts themselves.

    ``reverts`` (``rev_id``) names the revisions that revert. One that opens a turn undoes the whole turn before
    it; one within a turn follows the same user's edit and undoes nothing.
    """
    marked = reverts.select("rev_id").distinct()
    turns = article_turns(revisions, stretch_seconds)
    undoing = turns.join(marked, turns["first_rev_id"] == marked["rev_id"], "left_semi")
    undoing = undoing.select("article_id", (F.col("turn") - 1).alias("turn"), F.col("username").alias("by"))
    undone = (
        turns.join(undoing, ["article_id", "turn"])
        .groupBy("username", "by")
        .agg(F.sum("edits").alias("edits"))
        .groupBy("username")
        .agg(F.sum("edits").alias("undone"), F.count(F.lit(1)).alias("undone_by"))
    )
    own = revisions.join(marked, "rev_id", "left_semi").groupBy("username").agg(F.count(F.lit(1)).alias("reverts"))
    totals = revisions.groupBy("username").agg(F.count(F.lit(1)).alias("revisions"))
    return totals.join(undone, "username", "left").join(own, "username", "left").select(
        "username", "revisions", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("undone", "undone_by", "reverts")]
    )
