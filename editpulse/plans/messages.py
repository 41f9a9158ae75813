"""Batch questions over the stored edit stream (broker messages kept as a table).

These are the batch twins of the streaming jobs: the same parsing and counting over every stored
message at once, with no message dropped for lateness. They serve backfills and as checks on the
streaming results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import activity, edits, reports, sketches
from editpulse.session import use_utc
from editpulse.sources import tables


def stamped_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return edits.parse_stream_messages(tables.edit_messages(spark, tables_dir))


def parse_stream_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages as typed edits with both clocks."""
    return stamped_edits(spark, tables_dir)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be parsed, with the reason."""
    use_utc(spark)
    return edits.quarantine_bad_messages(tables.edit_messages(spark, tables_dir))


def edits_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per ingest second."""
    return activity.edits_per_second(stamped_edits(spark, tables_dir))


def user_edits_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per user and ingest second."""
    return activity.user_edits_per_second(stamped_edits(spark, tables_dir))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per user over the whole stream."""
    return activity.user_activity(stamped_edits(spark, tables_dir))


def user_edits_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per user and ingest date."""
    return activity.user_edits_per_day(stamped_edits(spark, tables_dir))


def user_avg_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per active ingest second of each user."""
    return activity.user_avg_activity(user_edits_per_second(spark, tables_dir))


def filter_active_users(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """Users with more than ``threshold`` edits in total."""
    return activity.filter_active_users(user_activity(spark, tables_dir), threshold)


def batch_stream_flags(spark: SparkSession, tables_dir: str, threshold: int | None = 100) -> DataFrame:
    """User ingest seconds above ``threshold`` over the whole stored stream."""
    return activity.flag_bursts(user_edits_per_second(spark, tables_dir), threshold)


def dashboard_throughput(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """The ``n`` newest per-second totals, newest first."""
    return reports.recent_throughput(edits_per_second(spark, tables_dir), n)


def series_bounds(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """Value-axis range of the throughput chart."""
    return reports.series_bounds(dashboard_throughput(spark, tables_dir, n))


def approx_distinct_editors_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct editors per ingest minute."""
    return sketches.approx_distinct_editors_per_minute(stamped_edits(spark, tables_dir))


def heavy_hitter_users(spark: SparkSession, tables_dir: str, k: int = 20, counters: int = 10_000) -> DataFrame:
    """The most active users, estimated in bounded memory."""
    return sketches.heavy_hitter_users(stamped_edits(spark, tables_dir), k, counters)
