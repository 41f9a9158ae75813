"""Readers for the stored inputs of the edit-log jobs.

Each reader names its columns, so a query reads only what it uses and Spark prunes the rest at the
Parquet scan. Tables are folders or files of Parquet under one base path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DUMP_LINES = "dump_lines"
EDIT_MESSAGES = "edit_messages"
USER_SECOND_WRITES = "user_second_writes"
FLAGGED_USERS = "flagged_users"
BLOCKED_USERS = "blocked_users"

# Columns of a broker message as a Kafka source delivers it.
MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def dump_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the revision-history dumps: ``file_name, line_no, value``."""
    return read_table(spark, base, DUMP_LINES).select("file_name", "line_no", "value")


MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def edit_messages(spark: SparkSession, base: str) -> DataFrame:
    """The stored edit stream in broker layout."""
    return read_table(spark, base, EDIT_MESSAGES).select(*MESSAGE_COLUMNS)


def edit_messages_in_arrival_order(spark: SparkSession, base: str) -> DataFrame:
    """The stored edit stream with ``arrival``, each message's position in arrival order.

    Rows of the stored table are in arrival order, file after file by name. ``arrival`` keeps that order once
    Spark splits the files into parallel tasks.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    stored = read_table(spark, base, EDIT_MESSAGES).select(*MESSAGE_COLUMNS, *place)
    # The window has one row per file.
    before = F.sum("rows").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = stored.groupBy("file").agg(F.count(F.lit(1)).alias("rows")).select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return stored.join(F.broadcast(files), "file").select(*MESSAGE_COLUMNS, (F.col("before") + F.col("row")).alias("arrival"))


def user_second_writes(spark: SparkSession, base: str) -> DataFrame:
    """Write log of the per-user, per-second serving store: one row per key and micro-batch."""
    return read_table(spark, base, USER_SECOND_WRITES).select(
        "username", "edit_time", "edit_count", "batch_id"
    )


def flagged_users(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the relational flagged-users table: ``username, edit_timestamp, editcount``."""
    return read_table(spark, base, FLAGGED_USERS).select(
        "username",
        F.col("edit_timestamp").cast("timestamp").alias("edit_timestamp"),
        F.col("editcount").cast("int").alias("editcount"),
    )


def blocked_users(spark: SparkSession, base: str) -> DataFrame:
    """The denylist: ``username, reason, listed_at``."""
    return read_table(spark, base, BLOCKED_USERS).select("username", "reason", "listed_at")
