"""Reads of the per-user, per-second serving store and the dashboard's questions over it.

The store is a write log: each micro-batch writes at most one row per ``(username, edit_time)`` with
its ``batch_id``, and a later batch overwrites an earlier one. Resolving the log is a partial
aggregation, so it runs in parallel however many batches wrote a key. Top-n reports use
``orderBy(...).limit(n)``, which Spark plans as a per-task top-n, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNT = "edit_count"
STORE_KEY = ("username", "edit_time")


def resolve_serving_counts(writes: DataFrame) -> DataFrame:
    """The store as it stands: per key, the count written by the largest ``batch_id``."""
    return writes.groupBy(*STORE_KEY).agg(
        F.max_by(COUNT, "batch_id").alias(COUNT), F.max("batch_id").alias("batch_id")
    )


def cumulative_serving_counts(writes: DataFrame) -> DataFrame:
    """Per key, the sum of the partial counts of distinct batches, ignoring replayed batches.

    Also returns how many batches wrote the key and the last one.
    """
    per_batch = writes.groupBy(*STORE_KEY, "batch_id").agg(F.max(COUNT).alias(COUNT))
    return per_batch.groupBy(*STORE_KEY).agg(
        F.sum(COUNT).alias(COUNT),
        F.count(F.lit(1)).alias("batches"),
        F.max("batch_id").alias("last_batch_id"),
    )


def flagged_keys(store: DataFrame, threshold: int = 100) -> DataFrame:
    """Stored keys whose count is strictly above ``threshold``."""
    return store.filter(F.col(COUNT) > threshold)


def latest_flags(store: DataFrame, threshold: int = 100, n: int = 5) -> DataFrame:
    """The ``n`` flagged keys with the latest ``edit_time``, ties by username (code-point order)."""
    return (
        flagged_keys(store, threshold)
        .orderBy(F.desc("edit_time"), "username")
        .limit(n)
        .select("edit_time", "username", COUNT)
    )


def latest_flagged_user(store: DataFrame, threshold: int = 100) -> DataFrame:
    """Username of the most recent flagged key, or no row when nothing is flagged."""
    return latest_flags(store, threshold, 1).select("username")


def newest_first(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the latest ``edit_time``, numbered from 1 for the newest.

    The limit runs first, so the numbering window sees at most ``n`` rows.
    """
    top = df.orderBy(F.desc("edit_time")).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(F.desc("edit_time"))))


def flagged_user_recent(store: DataFrame, threshold: int = 100, n: int = 10) -> DataFrame:
    """The latest flagged user's ``n`` newest stored counts, flagged or not, newest first."""
    return flagged_user_recent_of(store, latest_flagged_user(store, threshold), n)


def flagged_user_recent_of(store: DataFrame, user: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest stored counts of the user in the one-row table ``user``, newest first."""
    series = store.join(user, "username", "left_semi").select("username", "edit_time", COUNT)
    return newest_first(series, n).select("username", "edit_time", COUNT, "position")


def recent_per_user(store: DataFrame, n: int = 10) -> DataFrame:
    """Every user's ``n`` newest stored counts, numbered from 1 for the newest.

    ``row_number() <= n`` lets Spark cut each task's rows to ``n`` per user before the shuffle.
    """
    w = Window.partitionBy("username").orderBy(F.desc("edit_time"))
    return (
        store.select("username", "edit_time", COUNT)
        .withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
    )


def flagged_user_history(store: DataFrame, threshold: int = 100) -> DataFrame:
    """The whole stored series of every user with at least one flagged second.

    The flagged users are a semi join; adaptive execution broadcasts them when they prove small.
    """
    users = flagged_keys(store, threshold).select("username").distinct()
    return store.join(users, "username", "left_semi").select("username", "edit_time", COUNT)


def lookup_user(store: DataFrame, username: str) -> DataFrame:
    """All stored counts of one user; the name is matched exactly, as data, never as SQL text."""
    return store.filter(F.col("username") == F.lit(username)).select("username", "edit_time", COUNT)


def recent_throughput(totals: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` newest per-second totals, newest first; empty seconds are not filled."""
    return newest_first(totals.select("edit_time", COUNT), n)


def dashboard_panels(totals: DataFrame, user_seconds: DataFrame, flags: DataFrame) -> DataFrame:
    """The dashboard's panels in one table: newest totals, newest flags, and the latest flagged user's counts.

    ``flags`` holds flagged user seconds only. Rows are numbered from 1 in each panel, newest first.
    """
    newest = latest_flags(flags, 0, 5)
    order = Window.orderBy(F.desc("edit_time"), "username")
    panels = {
        "throughput": recent_throughput(totals).withColumn("username", F.lit(None).cast("string")),
        "flags": newest.withColumn("position", F.row_number().over(order)),
        "user": flagged_user_recent_of(user_seconds, latest_flagged_user(flags, 0)),
    }
    rows = [df.select(F.lit(p).alias("panel"), "position", "edit_time", "username", COUNT) for p, df in panels.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def series_bounds(series: DataFrame) -> DataFrame:
    """Value-axis range of a plotted series: ``min(0, least value)`` to ``max(50, 1.3 * greatest)``."""
    return series.agg(
        F.least(F.lit(0.0), F.coalesce(F.min(COUNT).cast("double"), F.lit(0.0))).alias("lo"),
        F.greatest(F.lit(50.0), F.coalesce(F.max(COUNT) * 1.3, F.lit(0.0))).alias("hi"),
    )


def count_histogram(series: DataFrame, bins: int = 10, value: str = COUNT) -> DataFrame:
    """Equal-width histogram with ``bins`` bins over ``[min, max]``, empty bins included.

    The last bin includes the maximum; a constant series is widened by 0.5 each way; NULL values
    are left out. The range is a one-row aggregate read as a scalar subquery, and the bin numbers
    come from ``spark.range``.
    """
    spark = series.sparkSession
    # A missing count is not a value; least() would otherwise put it in the last bin.
    series = series.filter(F.col(value).isNotNull())
    stats = series.agg(F.min(value).cast("double").alias("mn"), F.max(value).cast("double").alias("mx"))
    rng = stats.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    width = (hi - lo) / F.lit(bins)
    idx = F.floor((F.col(value).cast("double") - lo) / width).cast("int") + 1
    counted = (
        series.select(F.least(idx, F.lit(bins)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.filter(lo.isNotNull())
    return grid.join(counted, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        (lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )
