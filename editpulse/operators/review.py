"""Evidence for administrators: how denylist entries match editors, and what happened in each burst."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from editpulse.operators import activity
from editpulse.session import materialize

COUNT = activity.COUNT

# One suspect in so many is compared first, to learn which similarity is worth counting.
FIRST_PASS = 16
PAIRS_PER_PART = 500_000
PAIRS_PER_TASK = 4_000_000


@F.pandas_udf(StringType())
def spelling(names: pd.Series) -> pd.Series:
    """Name without outer spaces, composed to NFC and in lower case; Spark has no function for NFC."""
    return names.map(lambda n: unicodedata.normalize("NFC", n.strip(" ")).lower(), na_action="ignore")


def check_denylist(edits: DataFrame, denylist: DataFrame) -> DataFrame:
    """Per listed name: the editor it means, by exact name or else by spelling, and how many look alike.

    ``match`` is ``exact``, ``near`` (only outer spaces, case or Unicode form differ) or ``none``. Of several
    near editors, the one with the most edits is named, ties to the smallest name. Edits are counted per
    editor first, so only distinct names are compared.
    """
    listed = denylist.select("username").distinct().withColumn("spelling", spelling("username"))
    editors = edits.groupBy(F.col("username").alias("editor")).agg(F.count(F.lit(1)).alias("edits"))
    alike = listed.join(editors.withColumn("spelling", spelling("editor")), "spelling", "left")
    exact = F.col("editor") == F.col("username")
    best = F.struct(F.when(exact, 0).otherwise(1), -F.col("edits"), "editor")
    found = alike.groupBy("username").agg(
        F.min_by(F.struct("editor", "edits"), best).alias("best"),
        F.count_if(exact).alias("exact"),
        F.count("editor").alias("alike_editors"),
    )
    match = F.when(F.col("exact") > 0, "exact").when(F.col("alike_editors") > 0, "near").otherwise("none")
    return found.select(
        "username", match.alias("match"), "best.editor", F.coalesce("best.edits", F.lit(0)).alias("edits"), "alike_editors"
    )


def review_cases(edits: DataFrame, denylist: DataFrame, flagged_before: DataFrame, threshold: int = 100) -> DataFrame:
    """Per burst episode: its distinct revisions and articles, the user's edits, listing and earlier flags.

    Few revisions among many edits point to repeated lines rather than to a busy editor. An episode is made
    of flagged seconds, so its edits are found by joining on user and second, not by a range of times.
    """
    per_second = activity.user_edits_by_edit_time(edits)
    episodes = activity.burst_episodes(activity.flag_bursts(per_second, threshold)).select("username", "start_time", "end_time", "edits")
    case = ["username", "start_time"]
    seconds = episodes.select(*case, F.explode(F.expr("sequence(start_time, end_time, interval 1 second)")).alias("edit_ts"))
    revisions = edits.join(seconds, ["username", "edit_ts"]).select(*case, "article_id", "rev_id").distinct()
    per_article = revisions.groupBy(*case, "article_id").agg(F.count(F.lit(1)).alias("n"))
    articles = per_article.groupBy(*case).agg(
        F.count(F.lit(1)).alias("articles"), F.max_by("article_id", F.struct("n", -F.col("article_id"))).alias("top_article_id")
    )
    distinct = revisions.select(*case, "rev_id").distinct().groupBy(*case).agg(F.count(F.lit(1)).alias("revisions"))
    totals = per_second.groupBy("username").agg(F.sum(COUNT).alias("user_edits"))
    listed = denylist.select("username").distinct().withColumn("listed", F.lit(True))
    earlier = flagged_before.filter(F.col("editcount") > threshold).groupBy("username").agg(F.count(F.lit(1)).alias("earlier_flags"))
    return (
        episodes.join(distinct, case)
        .join(articles, case)
        .join(totals, "username")
        .join(listed, "username", "left")
        .join(earlier, "username", "left")
        .select(
            *case, "end_time", "edits", "revisions", "articles", "top_article_id", "user_edits",
            F.coalesce("listed", F.lit(False)).alias("listed"), F.coalesce("earlier_flags", F.lit(0)).alias("earlier_flags"),
        )
    )


def find_block_evaders(edits: DataFrame, denylist: DataFrame, min_shared: int = 2, top: int = 10) -> DataFrame:
    """For each listed user, the ``top`` unlisted users whose edited articles match theirs best, best first.

    ``similarity`` is the number of articles both edited over the number that either did; fewer than
    ``min_shared`` shared articles don't count. It is at most the smaller number of articles over the larger.
    So a first pass over a few suspects finds, for each listed user, a similarity that ``top`` of them reach,
    and the second pass counts only pairs of all suspects that can reach it too.
    """
    names = denylist.select("username").filter(F.col("username").isNotNull()).distinct().withColumn("listed", F.lit(True))
    edited = materialize(edits.select("username", "article_id").distinct())
    users = edited.groupBy("username").agg(F.count(F.lit(1)).alias("articles")).filter(F.col("articles") >= min_shared)
    rows = materialize(edited.join(users, "username").join(names, "username", "left"))
    blocked = rows.filter("listed").select("article_id", "username", F.col("articles").alias("own_articles"))
    others = rows.filter("listed IS NULL").select("article_id", F.col("username").alias("suspect"), "articles")
    best = Window.partitionBy("username").orderBy(F.desc("similarity"), "suspect")

    def closest(suspects: DataFrame, listed: DataFrame) -> DataFrame:
        either = F.col("own_articles") + F.col("articles") - F.col("shared_articles")
        return (
            _pairs_on_articles(suspects, listed)
            .groupBy("username", "suspect", "own_articles", "articles")
            .agg(F.count(F.lit(1)).alias("shared_articles"))
            .filter(F.col("shared_articles") >= min_shared)
            .withColumn("similarity", F.col("shared_articles") / either)
            .withColumn("position", F.row_number().over(best))
            .filter(F.col("position") <= top)
        )

    few = others.filter(F.pmod(F.xxhash64("suspect"), F.lit(FIRST_PASS)) == 0)
    reached = closest(few, blocked.withColumn("least", F.lit(0.0))).filter(F.col("position") == top)
    least = materialize(reached.select("username", F.col("similarity").alias("least")))
    found = closest(others, blocked.join(least, "username", "left").fillna(0.0, ["least"]))
    return found.select("username", "suspect", "position", "shared_articles", "similarity")


def _pairs_on_articles(suspects: DataFrame, listed: DataFrame) -> DataFrame:
    """Each suspect with each listed user of the same article, where their numbers of articles allow ``least``.

    Articles with many pairs are cut into parts by suspect, and the parts are dealt to tasks by the number of
    pairs, because adaptive execution would size the tasks by their much smaller input.
    """
    per_article = suspects.groupBy("article_id").agg(F.count(F.lit(1)).alias("n")).join(
        listed.groupBy("article_id").agg(F.count(F.lit(1)).alias("own")), "article_id"
    )
    pairs = F.col("n") * F.col("own")
    parts = materialize(per_article.select("article_id", pairs.alias("pairs"), F.ceil(pairs / PAIRS_PER_PART).alias("parts")))
    total = parts.agg(F.sum("pairs")).first()[0] or 0
    tasks = max(suspects.sparkSession.sparkContext.defaultParallelism, -(-total // PAIRS_PER_TASK))
    keys = ["article_id", "part"]
    dealt = suspects.join(parts, "article_id").withColumn("part", F.pmod(F.xxhash64("suspect"), "parts")).drop("pairs", "parts")
    copied = listed.join(parts, "article_id").withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).drop("pairs", "parts")
    sizes = F.least("own_articles", "articles") / F.greatest("own_articles", "articles")
    return dealt.repartition(tasks, *keys).join(copied.repartition(tasks, *keys), keys).filter(sizes >= F.col("least"))
