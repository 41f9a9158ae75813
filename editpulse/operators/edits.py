"""Turning dump lines and broker messages into typed edits, and row-level edit operators.

All functions take and return DataFrames and use built-in column expressions only, so each one
stays inside whole-stage code generation and its filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions import lines as L

LINE_KEY = ("file_name", "line_no")
TYPED_EDIT_COLUMNS = (*LINE_KEY, *L.EDIT_COLUMNS)


def revision_lines(lines: DataFrame) -> DataFrame:
    """Lines whose text starts with ``REVISION`` (case-sensitive, no word boundary)."""
    return lines.filter(L.is_revision_line("value"))


def _parsed_once(df: DataFrame, carry: list[str], tokens, fields) -> DataFrame:
    """Split each row once and derive all fields from the tokens in one generator step.

    Filters on the derived columns (``reason IS NULL``) stay above the generator, so Catalyst cannot
    push them down and re-split the text inside every check.
    """
    split = df.select(*carry, F.inline(F.array(F.struct(tokens.alias("_tokens")))))
    return split.select(*carry, F.inline(F.array(F.struct(*fields(F.col("_tokens"))))))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Revision lines with their typed fields and ``reason``, NULL for valid edits.

    One pass yields both the edits and the rejects, so a load can write both from a single scan.
    """

    def fields(t):
        f = L.edit_fields(t)
        return [*[f[c].alias(c) for c in L.EDIT_COLUMNS], L.first_broken(L.edit_checks(t)).alias("reason")]

    return _parsed_once(revision_lines(lines), [*LINE_KEY, "value"], L.split_tokens("value"), fields)


def typed_edit_events(lines: DataFrame) -> DataFrame:
    """One typed row per valid revision line, repeats kept.

    Valid: exactly seven tokens, tag ``REVISION``, numeric article and revision ids that fit a
    bigint, and an edit time ``yyyy-MM-ddTHH:mm:ssZ`` that is a real UTC time. ``user_id`` is NULL
    when its token is not a plain digit string (anonymous editors).
    """
    return classify_lines(lines).filter(F.col("reason").isNull()).select(*TYPED_EDIT_COLUMNS)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Revision lines that are not valid edits, with the first rule each breaks."""
    return (
        classify_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select(*LINE_KEY, "value", "reason")
    )


def repair_lines(lines: DataFrame) -> DataFrame:
    """Lines that are no valid edits but open like one: typed edit columns where they can be repaired, else NULLs.

    A line is repaired if only its spacing, the case of its tag, spaces in its title or a space in its edit
    time is wrong. Title pieces are joined with underscores. Returns the line key, ``value``, ``repaired`` and
    the seven edit columns.
    """
    broken = lines.filter(F.col("value").rlike(r"^ *(?i:REVISION)"))
    valid = L.is_revision_line("value") & L.line_reject_reason("value").isNull()
    pieces = F.split(F.trim(F.col("value"), F.lit(" ")), " +")

    def fields(t):
        n = F.size(t)
        stamp = F.concat(F.get(t, n - 4), F.lit(" "), F.get(t, n - 3))
        apart = L.parse_stamp(stamp).isNotNull()
        edit_ts = F.when(apart, L.parse_stamp(stamp)).otherwise(L.parse_edit_time(F.get(t, n - 3)))
        titles = n - F.when(apart, 7).otherwise(6)
        title = F.when(titles > 0, F.array_join(F.slice(t, F.lit(4), F.greatest(titles, F.lit(0))), "_"))
        ids = [L.digits_to_long(L.token(t, i)) for i in (1, 2)]
        repaired = L.token(t, 0).rlike(r"^(?i:REVISION)\z") & ids[0].isNotNull() & ids[1].isNotNull() & edit_ts.isNotNull() & title.isNotNull()
        values = (F.lit(L.REVISION_TAG), *ids, title, edit_ts, F.get(t, n - 2), L.digits_to_long(F.get(t, n - 1)))
        repaired = F.coalesce(repaired, F.lit(False))
        return [repaired.alias("repaired"), *[F.when(repaired, v).alias(c) for c, v in zip(L.EDIT_COLUMNS, values)]]

    return _parsed_once(broken.filter(~valid), [*LINE_KEY, "value"], pieces, fields)


def edit_log_table(lines: DataFrame) -> DataFrame:
    """Revision lines cut into seven unchecked text columns, as the raw edit-log store takes them."""
    names = ("revision", "article_id", "rev_id", "article_title", "edittimestamp", "username", "user_id")
    return _parsed_once(
        revision_lines(lines),
        list(LINE_KEY),
        L.split_tokens("value"),
        lambda t: [L.token(t, i).alias(n) for i, n in enumerate(names)],
    )


def filter_registered(edits: DataFrame, prefix: str = "ip") -> DataFrame:
    """Drop edits whose username starts with ``prefix`` (literal, case-sensitive).

    The default ``"ip"`` also drops registered names such as ``ipomoea``; ``"ip:"`` drops only
    anonymous editors.
    """
    return edits.filter(~F.col("username").startswith(prefix))


def filter_denylist(edits: DataFrame, denylist: DataFrame) -> DataFrame:
    """Drop the edits of listed users, matching names exactly as listed.

    The list is reduced to distinct names; it is broadcast only after its size is checked, else
    the anti join shuffles.
    """
    names = denylist.select("username").distinct()
    return edits.join(names, "username", "left_anti").select(*edits.columns)


def lookup_revision(edits: DataFrame, rev_id: int) -> DataFrame:
    """All edits of one revision id (compared as a number)."""
    return edits.filter(F.col("rev_id") == F.lit(rev_id).cast("bigint"))


def most_repeated_revision(edits: DataFrame) -> DataFrame:
    """The revision id with the most valid lines, ties to the smallest id, as a one-row frame."""
    return (
        edits.groupBy("rev_id")
        .count()
        .orderBy(F.desc("count"), "rev_id")
        .limit(1)
        .select("rev_id")
    )


def preview_edits(edits: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` edits by ``rev_id, file_name, line_no``; a top-n, not a full sort."""
    return edits.orderBy("rev_id", "file_name", "line_no").limit(n)


def revision_articles(edits: DataFrame) -> DataFrame:
    """Distinct ``(rev_id, article_id, article_title)`` triples."""
    return edits.select("rev_id", "article_id", "article_title").distinct()


def revision_conflicts(edits: DataFrame) -> DataFrame:
    """Revision ids whose valid lines disagree on article, title, time, user or user id.

    Counted in two partial aggregations: lines per (rev_id, version), then versions per rev_id.
    """
    version = ["article_id", "article_title", "edit_ts", "username", "user_id"]
    per_version = edits.groupBy("rev_id", *version).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("rev_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("lines"))
        .filter(F.col("versions") >= 2)
    )


def load_audit_per_file(lines: DataFrame) -> DataFrame:
    """Per dump file: lines, revision lines, valid edits, rejects and the edit-time range."""
    is_rev = L.is_revision_line("value")
    t = L.split_tokens("value")
    valid = is_rev & L.first_broken(L.edit_checks(t)).isNull()
    ts = F.when(valid, L.parse_edit_time(L.token(t, 4)))
    audited = lines.select("file_name", is_rev.alias("is_rev"), valid.alias("valid"), ts.alias("ts"))
    return audited.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_rev").alias("revision_lines"),
        F.count_if("valid").alias("valid_edits"),
        (F.count_if("is_rev") - F.count_if("valid")).alias("rejects"),
        F.min("ts").alias("first_edit_ts"),
        F.max("ts").alias("last_edit_ts"),
    )


def with_edit_date(edits: DataFrame) -> DataFrame:
    """Add ``edit_date``, the date of ``edit_ts`` in the session zone (UTC in every job)."""
    return edits.withColumn("edit_date", F.to_date("edit_ts"))


def latest_per_revision(edits: DataFrame) -> DataFrame:
    """One row per ``rev_id``: the edit of greatest ``(file_name, line_no)``.

    This is the table left after loading files in name order, each upserting by revision id. It is
    a partial aggregation, so a revision repeated across many files never gathers in one task.
    """
    row = F.struct(*[F.col(c) for c in L.EDIT_COLUMNS])
    order = F.struct("file_name", "line_no")
    return (
        edits.groupBy("rev_id")
        .agg(F.max_by(row, order).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in L.EDIT_COLUMNS])
    )


# ---- broker messages ----------------------------------------------------------------------------

MESSAGE_KEY = ("partition", "offset")
STAMPED_EDIT_COLUMNS = (*MESSAGE_KEY, *L.EDIT_COLUMNS, "ingest_ts")


def classify_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with typed edit fields, ``ingest_ts`` and ``reason``, NULL for valid ones.

    ``keep`` names further input columns to carry along, such as the broker ``timestamp``.
    """

    def fields(t):
        f = L.edit_fields(t)
        return [
            *[f[c].alias(c) for c in L.EDIT_COLUMNS],
            L.message_stamp(t).alias("ingest_ts"),
            L.message_reject_reason("value", t).alias("reason"),
        ]

    carry = [*MESSAGE_KEY, "value", *[c for c in keep if c != "value"]]
    return _parsed_once(messages, carry, L.split_tokens(L.message_text("value")), fields)


def parse_stream_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid messages as typed edits stamped with ``ingest_ts``; works on batch and stream input."""
    return (
        classify_messages(messages, keep)
        .filter(F.col("reason").isNull())
        .select(*STAMPED_EDIT_COLUMNS, *keep)
    )


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be parsed, with the first rule each breaks; retries kept."""
    return (
        classify_messages(messages)
        .filter(F.col("reason").isNotNull())
        .select(*MESSAGE_KEY, "value", "reason")
    )


def stamp_messages(lines: DataFrame, stamp: Column) -> DataFrame:
    """Revision lines as message text: the line, one space, then the send time as text."""
    return lines.select(
        *LINE_KEY, F.concat(F.col("value"), F.lit(" "), L.format_second(stamp)).alias("value")
    )
