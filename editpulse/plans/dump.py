"""Batch questions over the revision-history dumps.

Each function takes the Spark session and the folder holding the input tables and returns a lazy
DataFrame. All of them start from :func:`valid_edits`, so every count uses the same parsing rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.operators import activity, articles, details, edits, review, sketches
from editpulse.session import scratch_path, use_utc
from editpulse.sources import tables


def valid_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return edits.typed_edit_events(tables.dump_lines(spark, tables_dir))


def per_user_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_edits_by_edit_time(valid_edits(spark, tables_dir))


def typed_edit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edit rows, one per valid revision line, repeats kept."""
    return valid_edits(spark, tables_dir)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision lines that fail validation, with the first rule broken."""
    use_utc(spark)
    return edits.quarantine_bad_lines(tables.dump_lines(spark, tables_dir))


def edit_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision lines as seven unchecked text columns."""
    return edits.edit_log_table(tables.dump_lines(spark, tables_dir))


def user_edits_by_edit_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per user and historic second."""
    return per_user_second(spark, tables_dir)


def batch_flag_bursts(spark: SparkSession, tables_dir: str, threshold: int | None = 100) -> DataFrame:
    """User seconds with more than ``threshold`` edits (``None`` keeps all)."""
    return activity.flag_bursts(per_user_second(spark, tables_dir), threshold)


def edits_per_edit_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per historic second."""
    return activity.edits_per_edit_second(valid_edits(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each space-separated token of revision lines."""
    return activity.token_counts(tables.dump_lines(spark, tables_dir))


def user_and_time_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per username and per edit-second text, in one result."""
    return activity.user_and_time_counts(valid_edits(spark, tables_dir))


def user_peak_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's busiest historic second."""
    return activity.user_peak_second(per_user_second(spark, tables_dir))


def user_rate_zscore_flags(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Seconds far above the user's own usual rate."""
    return activity.user_rate_zscore_flags(per_user_second(spark, tables_dir), z)


def burst_episodes(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """Consecutive flagged seconds of a user merged into episodes."""
    return activity.burst_episodes(batch_flag_bursts(spark, tables_dir, threshold))


def threshold_for_flag_budget(spark: SparkSession, tables_dir: str, budget: int = 100) -> DataFrame:
    """Lowest threshold that flags at most ``budget`` user seconds."""
    return activity.threshold_for_flag_budget(per_user_second(spark, tables_dir), budget)


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of per-user, per-second counts."""
    return sketches.approx_count_quantiles(per_user_second(spark, tables_dir))


def editor_kind_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits and editors per day, anonymous versus registered."""
    return activity.editor_kind_per_day(valid_edits(spark, tables_dir))


def filter_denylist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits of users not on the denylist."""
    return edits.filter_denylist(valid_edits(spark, tables_dir), tables.blocked_users(spark, tables_dir))


def flagged_excluding_blocked(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """Burst flags of users not on the denylist."""
    flags = batch_flag_bursts(spark, tables_dir, threshold)
    return edits.filter_denylist(flags, tables.blocked_users(spark, tables_dir))


def lookup_revision(spark: SparkSession, tables_dir: str, rev_id: int | None = None) -> DataFrame:
    """Every valid line of one revision; by default the revision with the most lines."""
    ev = valid_edits(spark, tables_dir)
    if rev_id is not None:
        return edits.lookup_revision(ev, rev_id)
    return ev.join(edits.most_repeated_revision(ev), "rev_id", "left_semi").select(*ev.columns)


def preview_edits(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` edits by revision id, file and line."""
    return edits.preview_edits(valid_edits(spark, tables_dir), n)


def revision_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct revision, article and title triples."""
    return edits.revision_articles(valid_edits(spark, tables_dir))


def revision_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision ids whose valid lines disagree."""
    return edits.revision_conflicts(valid_edits(spark, tables_dir))


def load_audit_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: lines, revisions, valid edits, rejects, edit-time range."""
    use_utc(spark)
    return edits.load_audit_per_file(tables.dump_lines(spark, tables_dir))


def revision_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment, minor mark and text size of every valid edit."""
    use_utc(spark)
    return details.revision_details(tables.dump_lines(spark, tables_dir))


def check_denylist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which denylist entries match an editor, and which miss one by spelling only."""
    return review.check_denylist(valid_edits(spark, tables_dir), tables.blocked_users(spark, tables_dir))


def review_cases(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """For every burst episode, the evidence needed to decide about blocking the user."""
    listed, flagged = tables.blocked_users(spark, tables_dir), tables.flagged_users(spark, tables_dir)
    return review.review_cases(valid_edits(spark, tables_dir), listed, flagged, threshold)


def edit_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's editing sessions over the dump, split by an idle gap."""
    return activity.edit_sessions(per_user_second(spark, tables_dir), gap_seconds)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged seconds, flagged users and denylisted flagged users for a range of thresholds."""
    return activity.threshold_sweep(per_user_second(spark, tables_dir), tables.blocked_users(spark, tables_dir))


def edit_wars(spark: SparkSession, tables_dir: str, min_turns: int = 4) -> DataFrame:
    """Articles where two users keep editing over each other in turn."""
    return articles.edit_wars(articles.article_turns(edits.latest_per_revision(valid_edits(spark, tables_dir))), min_turns)


def reverted_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each editor's work is undone by others, to tell vandals from busy editors.

    A revision reverts if the comment below any of its lines says so.
    """
    comments = revision_details(spark, tables_dir)
    reverts = comments.filter(F.lower("comment").contains("revert"))
    return articles.reverted_editors(edits.latest_per_revision(valid_edits(spark, tables_dir)), reverts)


def find_block_evaders(spark: SparkSession, tables_dir: str, min_shared: int = 2, top: int = 10) -> DataFrame:
    """For every listed user, the unlisted accounts that edit the same articles."""
    return review.find_block_evaders(valid_edits(spark, tables_dir), tables.blocked_users(spark, tables_dir), min_shared, top)


def stored_peaks(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each user's largest number of edits in one historic second, ``username, peak_count``, stored for live jobs.

    Repeated lines of a revision count once.
    """
    path = out or scratch_path(spark, "peaks")
    once = valid_edits(spark, tables_dir).select("username", "edit_ts", "rev_id").distinct()
    peaks = activity.user_edits_by_edit_time(once).groupBy("username").agg(F.max(activity.COUNT).alias("peak_count"))
    peaks.write.parquet(path)
    return spark.read.parquet(path)
