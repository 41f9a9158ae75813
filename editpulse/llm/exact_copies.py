"""Exact duplicates of documents, with the largest groups of copies taken out before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.llm.tables import documents, read_documents, stored

# The sketch keeps so many counters and reports so many digests at most; both bound what is broadcast.
COUNTERS = 8192
FREQUENT_DIGESTS = 1000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case (other letters keep their case); null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    # lower() is the faster of the two and does the same to text that is all ASCII.
    return F.sha2(F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower())), 256)


def mark_copies(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for each row; the largest doc_id of equal texts stays.

    A Misra-Gries sketch over all digests names the frequent ones. Their exact size and winner are
    aggregated and broadcast, so rows of large groups are settled where they are read; only the
    remaining digests, whose groups are small, are shuffled. Empty and null texts are one group.
    Rows that repeat a doc_id share its verdict.
    """
    rows = stored(documents(docs).select("doc_id", F.unhex(text_digest(F.col("text"))).alias("digest")), "digests")
    sketch = rows.agg(F.expr(f"approx_top_k(hex(digest), {FREQUENT_DIGESTS}, {COUNTERS})").alias("top"))
    candidates = sketch.select(F.explode("top.item").alias("item")).select(F.unhex("item").alias("digest"))
    winner = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    verified = rows.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*winner)
    frequent = stored(verified.where("group_size > 1"), "frequent")

    settled = rows.join(F.broadcast(frequent), "digest", "left")
    same = Window.partitionBy("digest")
    others = (
        settled.where("keep_id IS NULL")
        .select("doc_id", "digest")
        .withColumns({"keep_id": F.max("doc_id").over(same), "group_size": F.count("*").over(same)})
    )
    return (
        settled.where("keep_id IS NOT NULL")
        .unionByName(others)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays, over the whole documents table."""
    return mark_copies(read_documents(spark, tables_dir))
