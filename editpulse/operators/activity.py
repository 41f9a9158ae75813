"""Edit counts per second, user and day, and the burst rules drawn from them.

Every count is a ``groupBy(...).count()``: Spark plans a partial aggregation before the shuffle and
a final one after it, so a hot key (a bot making a tenth of all edits) is pre-summed in every task
and never travels row by row. Counts include repeated lines; seconds without edits have no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions import lines as L

COUNT = "edit_count"


def _count(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT))


# ---- counts over the ingest clock (stream messages) ----------------------------------------------

def edits_per_second(stamped: DataFrame) -> DataFrame:
    """Total edits per ingest second: ``edit_time, edit_count``."""
    return _count(stamped.select(F.col("ingest_ts").alias("edit_time")), "edit_time")


def user_edits_per_second(stamped: DataFrame) -> DataFrame:
    """Edits per user and ingest second: ``username, edit_time, edit_count``."""
    return _count(
        stamped.select("username", F.col("ingest_ts").alias("edit_time")), "username", "edit_time"
    )


def user_activity(stamped: DataFrame) -> DataFrame:
    """Edits per user over the whole input: ``username, edit_count``."""
    return _count(stamped.select("username"), "username")


def user_edits_per_day(stamped: DataFrame) -> DataFrame:
    """Edits per user and ingest date: ``username, edit_date, edit_count``."""
    return _count(
        stamped.select("username", F.to_date("ingest_ts").alias("edit_date")), "username", "edit_date"
    )


def user_avg_activity(per_second: DataFrame) -> DataFrame:
    """Per user: total edits, active seconds and edits per active second, from per-second counts."""
    return per_second.groupBy("username").agg(
        F.sum(COUNT).alias(COUNT),
        F.count(F.lit(1)).alias("active_seconds"),
        (F.sum(COUNT) / F.count(F.lit(1))).cast("double").alias("avg_edits"),
    )


def filter_active_users(activity: DataFrame, threshold: int = 100) -> DataFrame:
    """Users whose total edits are strictly above ``threshold``."""
    return activity.filter(F.col(COUNT) > threshold)


# ---- counts over the historic edit clock (dumps) -------------------------------------------------

def user_edits_by_edit_time(edits: DataFrame) -> DataFrame:
    """Edits per user and historic second, anonymous editors included."""
    return _count(
        edits.select("username", F.col("edit_ts").alias("edit_time")), "username", "edit_time"
    )


def edits_per_edit_second(edits: DataFrame) -> DataFrame:
    """Total edits per historic second."""
    return _count(edits.select(F.col("edit_ts").alias("edit_time")), "edit_time")


def flag_bursts(counts: DataFrame, threshold: int | None = 100) -> DataFrame:
    """Counts strictly above ``threshold``: 101 edits in a second is a burst, 100 is not.

    ``None`` keeps every count.
    """
    return counts if threshold is None else counts.filter(F.col(COUNT) > threshold)


def token_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every space-separated token of revision lines, empty tokens included."""
    rev = lines.filter(L.is_revision_line("value"))
    return rev.select(F.explode(L.split_tokens("value")).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")
    )


def user_and_time_counts(edits: DataFrame) -> DataFrame:
    """Edits per username and per edit second as text, both in one ``key, n`` result."""
    keys = F.array(F.col("username"), L.format_second("edit_ts"))
    return edits.select(F.explode(keys).alias("key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("n")
    )


def user_peak_second(per_second: DataFrame) -> DataFrame:
    """Per user: busiest second (earliest on ties), its count, total edits and active seconds.

    "Largest count, then earliest second" is one number, ``count * 10^12 - epoch seconds``, so
    ``max_by`` runs as a hash aggregation. Epoch seconds of all years that timestamps can hold stay
    below 10^12.
    """
    order = F.col(COUNT).cast("decimal(20,0)") * F.lit(10**12).cast("decimal(13,0)") - F.unix_seconds("edit_time")
    return per_second.groupBy("username").agg(
        F.max_by("edit_time", order).alias("peak_time"),
        F.max(COUNT).alias("peak_count"),
        F.sum(COUNT).alias("total_edits"),
        F.count(F.lit(1)).alias("active_seconds"),
    )


def editor_kind_per_day(edits: DataFrame) -> DataFrame:
    """Edits and distinct editors per historic date, split into anonymous (``ip:``) and registered."""
    kind = F.when(F.col("username").startswith("ip:"), "anonymous").otherwise("registered")
    per_user = edits.groupBy(
        F.to_date("edit_ts").alias("edit_date"), kind.alias("editor_kind"), "username"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("edit_date", "editor_kind").agg(
        F.sum("n").alias("edits"), F.count(F.lit(1)).alias("editors")
    )


def user_rate_zscore_flags(per_second: DataFrame, z: float = 3.0) -> DataFrame:
    """Seconds where a user edits more than ``z`` population deviations above their own mean.

    The test ``c > mean + z * std`` is decided exactly on integer sums, as
    ``n*c - S > 0 and (n*c - S)^2 > z^2 * (n*Q - S^2)`` with ``n`` active seconds, ``S`` the sum and
    ``Q`` the sum of squares, so a user with equal counts is never flagged by rounding. Per-user
    sums are a partial aggregation joined back on username; adaptive execution splits the
    partition of a hot user in that join.
    """
    big = "decimal(38,0)"
    stats = per_second.groupBy("username").agg(
        F.count(F.lit(1)).cast(big).alias("_n"),
        F.sum(COUNT).cast(big).alias("_s"),
        F.sum(F.col(COUNT) * F.col(COUNT)).cast(big).alias("_q"),
        F.avg(COUNT).alias("mean_count"),
        F.stddev_pop(COUNT).alias("std_count"),
    )
    lhs = F.col("_n") * F.col(COUNT).cast(big) - F.col("_s")
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    z2 = F.lit(float(z) * float(z)).cast("decimal(38,10)")
    return (
        per_second.join(stats, "username")
        .filter((lhs > 0) & (lhs * lhs > z2 * spread))
        .select(
            "username", "edit_time", COUNT, "mean_count",
            F.when(spread == 0, F.lit(0.0)).otherwise(F.col("std_count")).alias("std_count"),
        )
    )


def merge_positions(points: DataFrame, key: str, gap: int, bucket: int) -> DataFrame:
    """Merge the positions ``t`` of each ``key`` into runs in which neighbours are at most ``gap`` apart:
    ``key, s, e, n, w`` with the first and last position, their number, and the sum of their ``w``.

    Exact, in two levels, so no task ever orders all positions of one key:

    1. Within each (key, bucket of ``bucket`` positions), runs are numbered by a window over at most
       ``bucket`` rows.
    2. A run that is neither the first nor the last of its bucket has closer neighbours inside the
       bucket on both sides, so it is final. Only first and last runs can join runs of other
       buckets; they are merged by a second window per key over at most two rows per used bucket.

    ``bucket`` must be at least ``gap``.
    """
    pts = points.select(key, "t", "w").withColumn("b", F.floor(F.col("t") / bucket))
    w1 = Window.partitionBy(key, "b").orderBy("t")
    prev = F.lag("t").over(w1)
    starts = F.when(prev.isNull() | (F.col("t") - prev > gap), 1).otherwise(0)
    numbered = pts.withColumn("new", starts).withColumn(
        "run", F.sum("new").over(w1.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = numbered.groupBy(key, "b", "run").agg(
        F.min("t").alias("s"), F.max("t").alias("e"), F.count(F.lit(1)).alias("n"), F.sum("w").alias("w")
    )
    runs = runs.withColumn("last_run", F.max("run").over(Window.partitionBy(key, "b")))
    edge = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))
    interior = runs.filter(~edge).select(key, "s", "e", "n", "w")
    w2 = Window.partitionBy(key).orderBy("s")
    prev_end = F.lag("e").over(w2)
    joins = F.when(prev_end.isNull() | (F.col("s") - prev_end > gap), 1).otherwise(0)
    merged = (
        runs.filter(edge)
        .withColumn("new", joins)
        .withColumn("grp", F.sum("new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "grp")
        .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n"), F.sum("w").alias("w"))
        .drop("grp")
    )
    return interior.unionByName(merged)


def merge_runs(points: DataFrame, gap_seconds: int, bucket_seconds: int) -> DataFrame:
    """Merge each user's active seconds into runs where consecutive seconds are at most
    ``gap_seconds`` apart: ``username, start_time, end_time, seconds, edits``.

    Input: one row per ``(username, edit_time)`` with ``edit_count``. See :func:`merge_positions`.
    """
    if bucket_seconds < gap_seconds:
        raise ValueError("bucket_seconds must be at least gap_seconds")
    positions = points.select("username", F.unix_seconds("edit_time").alias("t"), F.col(COUNT).alias("w"))
    return merge_positions(positions, "username", gap_seconds, bucket_seconds).select(
        "username",
        F.timestamp_seconds("s").alias("start_time"),
        F.timestamp_seconds("e").alias("end_time"),
        F.col("n").alias("seconds"),
        F.col("w").alias("edits"),
    )


def burst_episodes(flags: DataFrame) -> DataFrame:
    """Runs of a user's flagged seconds exactly one second apart, as one episode each.

    Uses :func:`merge_runs` with hour buckets, so a bot flagged for years is still split across
    many tasks.
    """
    return merge_runs(flags, gap_seconds=1, bucket_seconds=3600)


def threshold_for_flag_budget(counts: DataFrame, budget: int = 100) -> DataFrame:
    """Smallest integer threshold ``t >= 0`` leaving at most ``budget`` counts strictly above it.

    The number of counts above ``t`` only changes at distinct count values, so the answer is 0 or
    one of them. Counts are first reduced to a histogram of distinct values, whose size is bounded
    by the largest count, then a running sum from the top gives the number above each value.
    """
    hist = counts.groupBy(F.col(COUNT).alias("v")).agg(F.count(F.lit(1)).alias("k"))
    above = Window.orderBy(F.desc("v")).rowsBetween(Window.unboundedPreceding, -1)
    cand = hist.select("v", F.coalesce(F.sum("k").over(above), F.lit(0)).alias("flagged"))
    zero = hist.select(
        F.lit(0).cast("bigint").alias("v"),
        F.sum(F.when(F.col("v") > 0, F.col("k")).otherwise(0)).alias("flagged"),
    )
    return (
        cand.unionByName(zero)
        .filter((F.col("flagged") <= budget) & (F.col("v") >= 0))
        .agg(F.min_by(F.struct("v", "flagged"), "v").alias("b"))
        .select(
            F.coalesce(F.col("b.v"), F.lit(0)).cast("bigint").alias("threshold"),
            F.coalesce(F.col("b.flagged"), F.lit(0)).cast("bigint").alias("flagged"),
        )
    )


def edit_sessions(per_second: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's editing sessions: runs of active seconds with no idle stretch longer than
    ``gap_seconds`` (30 minutes by default).

    Uses :func:`merge_runs` with day buckets over per-user, per-second counts, so raw edits are
    summed per second first and no task orders a user's whole history.
    """
    runs = merge_runs(per_second, gap_seconds=gap_seconds, bucket_seconds=max(86400, gap_seconds))
    return runs.select(
        "username",
        F.col("start_time").alias("session_start"),
        F.col("end_time").alias("last_edit"),
        "edits",
        F.col("seconds").alias("active_seconds"),
    )


DEFAULT_SWEEP = (1, 2, 5, 10, 20, 50, 100)


def threshold_sweep(per_second: DataFrame, denylist: DataFrame, thresholds=DEFAULT_SWEEP) -> DataFrame:
    """For each threshold: flagged user seconds, flagged users, and flagged users on the denylist.

    One aggregation of conditional counts over per-second counts and per-user peaks answers every
    threshold at once; the denylist is matched exactly and broadcast only after a size check.
    """
    names = denylist.select("username").distinct().withColumn("blocked", F.lit(True))
    peaks = per_second.groupBy("username").agg(F.max(COUNT).alias("v"))
    users = peaks.join(names, "username", "left").select(
        F.lit("user").alias("kind"), "v", F.coalesce("blocked", F.lit(False)).alias("blocked")
    )
    seconds = per_second.select(F.lit("second").alias("kind"), F.col(COUNT).alias("v"), F.lit(False).alias("blocked"))
    both = seconds.unionByName(users)
    aggs = []
    for i, t in enumerate(thresholds):
        above = F.col("v") > t
        aggs += [
            F.count_if((F.col("kind") == "second") & above).alias(f"s{i}"),
            F.count_if((F.col("kind") == "user") & above).alias(f"u{i}"),
            F.count_if((F.col("kind") == "user") & F.col("blocked") & above).alias(f"b{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(int(t)).cast("bigint").alias("threshold"),
                F.col(f"s{i}").alias("flagged_seconds"),
                F.col(f"u{i}").alias("flagged_users"),
                F.col(f"b{i}").alias("flagged_users_blocked"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return both.agg(*aggs).select(F.inline(rows))
