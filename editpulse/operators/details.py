"""What the dump lines below a revision line say about the edit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions import lines as L
from editpulse.operators import edits

# A line that opens a revision, valid or not: lines below an invalid one must not go to the edit above it.
HEADER = r"(?i)^ *revision"
BUCKET_LINES = 100_000


def _first_after(tag: str) -> Column:
    """Text after ``tag`` in the first line that starts with it."""
    has_tag = F.col("value").startswith(tag)
    return F.min_by(F.when(has_tag, F.expr(f"substring(value, {len(tag) + 1})")), F.when(has_tag, F.col("line_no")))


def revision_details(lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Valid edits with the comment, minor mark and text size given below them, up to the next revision line.

    NULL stands for a missing tag and for a value that cannot be read. A line finds its revision within a
    bucket of ``bucket_lines`` lines of its file; only the last revision line of each bucket is handed on to
    the next ones, so no task holds a whole file.
    """
    header = F.col("value").rlike(HEADER)
    tagged = F.col("value").rlike("^(COMMENT|MINOR|TEXTDATA) ")
    rows = lines.filter(header | tagged).select(
        "file_name", "line_no", F.when(~header, F.col("value")).alias("value"),
        F.when(header, F.col("line_no")).alias("header"), F.floor(F.col("line_no") / bucket_lines).alias("bucket"),
    )
    last = rows.groupBy("file_name", "bucket").agg(F.max("header").alias("header"))
    before = Window.partitionBy("file_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = last.select("file_name", "bucket", F.max("header").over(before).alias("earlier"))
    above = Window.partitionBy("file_name", "bucket").orderBy("line_no")
    placed = rows.withColumn("header", F.max("header").over(above)).filter(F.col("value").isNotNull())
    owned = placed.join(handed_on, ["file_name", "bucket"]).withColumn("header", F.coalesce("header", "earlier"))
    found = owned.groupBy("file_name", F.col("header").alias("line_no")).agg(
        _first_after("COMMENT ").alias("comment"), _first_after("MINOR ").alias("minor"), _first_after("TEXTDATA ").alias("size")
    )
    events = edits.typed_edit_events(lines).select("file_name", "line_no", "rev_id", "username")
    minor = F.when(F.col("minor") == "1", True).when(F.col("minor") == "0", False)
    return events.join(found, ["file_name", "line_no"], "left").select(
        *events.columns, "comment", minor.alias("minor"), L.digits_to_long(F.col("size")).alias("text_size")
    )
