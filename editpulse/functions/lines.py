"""Column expressions that split, check and type revision lines and broker messages.

Every function here returns a Spark ``Column``; nothing runs in Python. A revision line is seven
tokens separated by single spaces::

    REVISION article_id rev_id article_title edit_time username user_id

and a broker message is the same line followed by the send time ``yyyy-MM-dd HH:mm:ss`` (two more
tokens), with or without a line feed before it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag that opens every revision line.
REVISION_TAG = "REVISION"

# Names of the seven tokens of a revision line, in line order.
EDIT_FIELDS = ("revision", "article_id", "rev_id", "article_title", "edit_ts", "username", "user_id")

# Column order of a typed edit row.
EDIT_COLUMNS = EDIT_FIELDS

# Historic edit time as written in dumps, and the producer's send-time stamp. Shapes end in
# \z, not $, because $ also matches before a trailing carriage return.
EDIT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"
EDIT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
STAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
STAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DIGITS_SHAPE = r"^[0-9]+\z"

# Reasons a revision line is rejected, in the order they are checked.
LINE_REJECT_REASONS = ("tokens", "tag", "article_id", "rev_id", "edit_ts")
# Reasons a broker message is rejected, in the order they are checked.
MESSAGE_REJECT_REASONS = ("null", "utf8", "tokens", "tag", "article_id", "rev_id", "edit_ts", "ingest_ts")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str) -> Column:
    """Split at every single space, keeping empty pieces (``"a  b"`` gives three tokens)."""
    return F.split(_c(text), " ", -1)


def token(tokens: Column, i: int) -> Column:
    """Token ``i`` counted from 0, or NULL when the line is shorter."""
    return F.get(tokens, i)


def is_revision_line(text: Column | str) -> Column:
    """Case-sensitive prefix test with no word boundary: ``REVISIONS`` passes, ``revision`` does not."""
    return _c(text).startswith(REVISION_TAG)


def digits_to_long(text: Column) -> Column:
    """An ASCII digit string that fits a bigint as a bigint, else NULL (no sign, no spaces)."""
    return F.when(text.rlike(DIGITS_SHAPE), text.try_cast("bigint"))


def parse_edit_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` as a UTC timestamp; NULL for other shapes or impossible times."""
    return F.when(text.rlike(EDIT_TIME_SHAPE), F.try_to_timestamp(text, F.lit(EDIT_TIME_PATTERN)))


def parse_stamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; NULL for other shapes or impossible times."""
    return F.when(
        text.rlike(STAMP_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def format_second(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text in the session time zone (UTC in every job)."""
    return F.date_format(_c(ts), STAMP_PATTERN)


def edit_fields(tokens: Column) -> dict[str, Column]:
    """The seven typed edit columns read from a token array (values are NULL where invalid)."""
    return {
        "revision": token(tokens, 0),
        "article_id": digits_to_long(token(tokens, 1)),
        "rev_id": digits_to_long(token(tokens, 2)),
        "article_title": token(tokens, 3),
        "edit_ts": parse_edit_time(token(tokens, 4)),
        "username": token(tokens, 5),
        "user_id": digits_to_long(token(tokens, 6)),
    }


def first_broken(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, or NULL when all pass."""
    expr = None
    for reason, ok in checks:
        bad = ~F.coalesce(ok, F.lit(False))
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr


def edit_checks(tokens: Column, n_tokens: int = 7) -> list[tuple[str, Column]]:
    """Validation rules for the seven edit tokens, in the order a reject reason is reported."""
    return [
        ("tokens", F.size(tokens) == n_tokens),
        ("tag", token(tokens, 0) == F.lit(REVISION_TAG)),
        ("article_id", digits_to_long(token(tokens, 1)).isNotNull()),
        ("rev_id", digits_to_long(token(tokens, 2)).isNotNull()),
        ("edit_ts", parse_edit_time(token(tokens, 4)).isNotNull()),
    ]


def line_reject_reason(text: Column | str) -> Column:
    """First rule a revision line breaks, or NULL for a valid edit."""
    return first_broken(edit_checks(split_tokens(text)))


def message_text(value: Column | str) -> Column:
    """Message bytes as text with every line feed removed, so both stamp layouts parse alike."""
    return F.replace(_c(value).cast("string"), F.lit("\n"), F.lit(""))


def message_stamp(tokens: Column) -> Column:
    """Send time from tokens 8 and 9 of a message."""
    return parse_stamp(F.concat(token(tokens, 7), F.lit(" "), token(tokens, 8)))


def message_reject_reason(value: Column | str, tokens: Column | None = None) -> Column:
    """First rule a broker message breaks, or NULL for a valid message.

    ``tokens`` may pass the already split message text, so it is not split twice.
    """
    v = _c(value)
    tokens = split_tokens(message_text(v)) if tokens is None else tokens
    checks = [
        ("null", v.isNotNull()),
        ("utf8", F.is_valid_utf8(v.cast("string"))),
        *edit_checks(tokens, n_tokens=9),
        ("ingest_ts", message_stamp(tokens).isNotNull()),
    ]
    return first_broken(checks)
