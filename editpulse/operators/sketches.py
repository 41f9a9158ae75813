"""Approximate answers in bounded memory: distinct editors, count quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT = "edit_count"
DEFAULT_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_editors_per_minute(stamped: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct usernames per ingest minute.

    Each task keeps one fixed-size sketch per minute and only sketches are shuffled; ``rsd`` is the
    relative standard error (1% by default, so 5% is five deviations).
    """
    return stamped.groupBy(F.date_trunc("minute", "ingest_ts").alias("minute")).agg(
        F.approx_count_distinct("username", rsd).cast("double").alias("editors_estimate")
    )


def approx_count_quantiles(
    counts: DataFrame, probabilities: Sequence[float] = DEFAULT_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """Greenwald-Khanna quantiles of ``edit_count``, rank error at most ``1 / accuracy``."""
    probs = [float(p) for p in probabilities]
    est = counts.agg(F.percentile_approx(COUNT, probs, accuracy).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("values").alias("value"))
    return est.select(F.inline(pairs)).select(
        F.col("p").cast("double").alias("p"), F.col("value").cast("bigint").alias("value")
    )


def heavy_hitter_users(stamped: DataFrame, k: int = 20, counters: int = 10_000) -> DataFrame:
    """The ``k`` most active users with their estimated counts.

    Each task keeps a sketch of at most ``counters`` users and only sketches are shuffled, so memory
    stays bounded however many users there are. Counts are exact up to about that many users.
    """
    top = stamped.agg(F.expr(f"approx_top_k(username, {int(k)}, {int(counters)})").alias("top"))
    found = top.select(F.inline("top")).select(F.col("item").alias("username"), F.col("count").alias("est_count"))
    return found.orderBy(F.desc("est_count"), "username")
