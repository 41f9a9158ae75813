"""Questions over the per-user, per-second serving store, as the dashboard asks them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import reports
from editpulse.session import materialize, use_utc
from editpulse.sources import tables
from editpulse.streaming import jobs


def live_dashboard(spark: SparkSession, serving_dir: str) -> DataFrame:
    """All panels, from the tables that the live count job keeps under ``serving_dir``."""
    use_utc(spark)
    key = ["username", "edit_time"]
    return reports.dashboard_panels(
        jobs.read_latest(spark, f"{serving_dir}/totals", ["edit_time"], jobs.TOTALS_SCHEMA),
        jobs.read_latest(spark, f"{serving_dir}/user_seconds", key, jobs.USER_SECOND_SCHEMA),
        jobs.read_latest(spark, f"{serving_dir}/flags", key, jobs.USER_SECOND_SCHEMA),
    )


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving store resolved: last write wins per key."""
    return reports.resolve_serving_counts(tables.user_second_writes(spark, tables_dir))


def flaggable(spark: SparkSession, tables_dir: str, threshold: int) -> DataFrame:
    """The resolved store, cut to keys that could be flagged: those with a write above ``threshold``.

    They are few, so only their writes are shuffled rather than the whole log.
    """
    writes = tables.user_second_writes(spark, tables_dir)
    keys = reports.flagged_keys(writes, threshold).select(*reports.STORE_KEY).distinct()
    return reports.resolve_serving_counts(writes.join(keys, [*reports.STORE_KEY], "left_semi"))


def resolve_serving_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the value of the last batch that wrote it."""
    return store(spark, tables_dir)


def cumulative_serving_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the partial counts of distinct batches added up."""
    return reports.cumulative_serving_counts(tables.user_second_writes(spark, tables_dir))


def dashboard_flag_table(spark: SparkSession, tables_dir: str, threshold: int = 100, n: int = 5) -> DataFrame:
    """The ``n`` most recent flagged user seconds."""
    return reports.latest_flags(flaggable(spark, tables_dir, threshold), threshold, n)


def latest_flagged_user(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """The user of the most recent flagged second."""
    return reports.latest_flagged_user(flaggable(spark, tables_dir, threshold), threshold)


def dashboard_user_drilldown(spark: SparkSession, tables_dir: str, threshold: int = 100, n: int = 10) -> DataFrame:
    """The latest flagged user's ``n`` newest stored counts."""
    return reports.flagged_user_recent_of(store(spark, tables_dir), latest_flagged_user(spark, tables_dir, threshold), n)


def count_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Histogram of the drill-down user's recent counts.

    The drill-down (at most ten rows) is checkpointed first: the histogram reads it three times,
    and each read would otherwise resolve the whole store again.
    """
    return reports.count_histogram(materialize(dashboard_user_drilldown(spark, tables_dir)), bins)


def recent_per_user(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Every user's ``n`` newest stored counts."""
    return reports.recent_per_user(store(spark, tables_dir), n)


def flagged_user_history(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """Whole stored series of every flagged user.

    The flagged users are found first, so only their writes are resolved.
    """
    users = reports.flagged_keys(flaggable(spark, tables_dir, threshold), threshold).select("username").distinct()
    writes = tables.user_second_writes(spark, tables_dir).join(users, "username", "left_semi")
    return reports.resolve_serving_counts(writes).select("username", "edit_time", "edit_count")


def lookup_user(spark: SparkSession, tables_dir: str, username: str | None = None) -> DataFrame:
    """All stored counts of one user; by default the most recently flagged one."""
    s = store(spark, tables_dir)
    if username is not None:
        return reports.lookup_user(s, username)
    chosen = latest_flagged_user(spark, tables_dir)
    return s.join(chosen, "username", "left_semi").select("username", "edit_time", "edit_count")
