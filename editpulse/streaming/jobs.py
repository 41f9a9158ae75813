"""Structured Streaming jobs over the edit stream.

Every job takes a streaming DataFrame in broker layout (``key, value, topic, partition, offset,
timestamp, ...``), parses it with the same functions as the batch jobs, and keeps its results in
*write logs*: each micro-batch writes the rows it changed under ``batch_id=N`` of a Parquet folder,
replacing that folder if the batch is replayed after a restart. Reading a log keeps, per key, the
row of the latest batch (:func:`read_latest`). Running counts come from Spark's state store in
update mode, so a second split over two micro-batches is counted whole, and a watermark on the
ingest clock bounds the state: a message more than ``delay`` older than the newest ingest time of
earlier micro-batches is dropped from the counts.

Each job is a :class:`StreamJob`: a set of started queries with their checkpoints, so it resumes
where it stopped. ``trigger`` is either ``{"processingTime": "5 seconds"}`` (run until stopped)
or ``{"availableNow": True}`` (process what is there, then stop).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editpulse.operators import activity, edits
from editpulse.sinks import files

DEFAULT_DELAY = "10 seconds"
# Reading a long log takes a task for so many rows.
ROWS_PER_TASK = 250_000

# Columns of the tables the jobs keep, for reading a log that holds no rows yet.
USER_SECOND_SCHEMA = "username string, edit_time timestamp, edit_count bigint"
SECOND_SCHEMA = "edit_time timestamp, edit_count bigint"
TOTALS_SCHEMA = "edit_time timestamp, edit_count bigint, global_id string"
USER_SCHEMA = "username string, edit_count bigint"
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, username string, edit_count bigint"
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
COUNT = "edit_count"


# ---- running jobs --------------------------------------------------------------------------------

@dataclass
class StreamJob:
    """Started streaming queries of one job and the logs they write.

    ``late`` counts the messages that came too late for the job's counts, from what it has stored.
    """

    spark: SparkSession
    queries: list[StreamingQuery]
    outputs: dict[str, str]
    late: Callable[[], int] | None = None

    def await_done(self, timeout: float | None = None) -> "StreamJob":
        """Wait for ``availableNow`` queries to finish, raising their error if one failed."""
        for q in self.queries:
            q.awaitTermination(timeout)
            if q.exception() is not None:
                raise q.exception()
        return self

    def stop(self) -> None:
        for q in self.queries:
            q.stop()

    def dropped_as_late(self) -> int:
        """Messages received but not counted, over all runs of the job."""
        if self.late is None:
            raise RuntimeError("this job does not store how many messages it received")
        return self.late()


def _start(
    df: DataFrame,
    name: str,
    checkpoint: str,
    trigger: dict,
    batch_writer: Callable[[DataFrame, int], None],
    mode: str = "update",
) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(batch_writer)
        .start()
    )


# Stores one micro-batch of a serving table: ``(table name, changed rows, batch_id)``.
TableWriter = Callable[[str, DataFrame, int], None]


def log_tables(out: str) -> TableWriter:
    """Keep each serving table as a write log ``out/<table>`` (the default)."""

    def write(table: str, rows: DataFrame, batch_id: int) -> None:
        files.write_batch(rows, f"{out}/{table}", batch_id)

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """A write log as a table: per key, the row written by the latest micro-batch.

    ``schema`` declares the logged columns so that a log without rows reads as an empty table.
    """
    log = files.read_batches(spark, path, schema)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    tasks = -(-log.count() // ROWS_PER_TASK)
    if keys and tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        log = log.repartition(tasks, *keys)
    # A batch writes at most one row per key, so each column's value at the largest batch_id comes
    # from the same row; per-column max_by keeps fixed-width columns in a hash aggregation.
    return log.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values]).select(*keys, *values)


def _total(spark: SparkSession, path: str, keys: list[str], schema: str) -> int:
    """Sum of the current counts in a log."""
    return read_latest(spark, path, keys, schema).agg(F.coalesce(F.sum(COUNT), F.lit(0))).first()[0]


# ---- running counts ------------------------------------------------------------------------------

def parsed(messages: DataFrame, delay: str | None = DEFAULT_DELAY) -> DataFrame:
    """Valid messages as stamped edits, with a watermark on ``ingest_ts`` unless ``delay`` is None."""
    stamped = edits.parse_stream_messages(messages)
    return stamped if delay is None else stamped.withWatermark("ingest_ts", delay)


def _second() -> Column:
    """The ingest second as a window to group by.

    Grouping by the time itself would drop a message that is exactly the delay behind; a window only
    closes once the watermark has reached its end.
    """
    return F.window("ingest_ts", "1 second").alias("second")


def running_user_second_counts(messages: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Cumulative edits per user and ingest second; state of a second is dropped after ``delay``."""
    return (
        parsed(messages, delay)
        .groupBy("username", _second())
        .agg(F.count(F.lit(1)).alias(COUNT))
        .select("username", F.col("second.start").alias("edit_time"), COUNT)
    )


def running_second_counts(messages: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Cumulative edits per ingest second."""
    return (
        parsed(messages, delay)
        .groupBy(_second())
        .agg(F.count(F.lit(1)).alias(COUNT))
        .select(F.col("second.start").alias("edit_time"), COUNT)
    )


def running_user_totals(messages: DataFrame) -> DataFrame:
    """Cumulative edits per user over the whole stream, late messages included (no watermark)."""
    return activity.user_activity(parsed(messages, None))


def running_window_counts(
    messages: DataFrame, size: str = "1 second", slide: str | None = None, delay: str = DEFAULT_DELAY
) -> DataFrame:
    """Cumulative edits per user in tumbling (``slide`` None) or sliding ingest-time windows."""
    w = F.window("ingest_ts", size, slide or size)
    return (
        parsed(messages, delay)
        .groupBy(w.alias("w"), "username")
        .agg(F.count(F.lit(1)).alias(COUNT))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "username", COUNT
        )
    )


def running_daily_user_counts(messages: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Cumulative edits per user and UTC ingest date; a day's state is dropped once it closes."""
    return (
        parsed(messages, delay)
        .groupBy(F.window("ingest_ts", "1 day").alias("d"), "username")
        .agg(F.count(F.lit(1)).alias(COUNT))
        .select("username", F.to_date(F.col("d.start")).alias("edit_date"), COUNT)
    )


def run_counts(
    counts: DataFrame,
    name: str,
    out: str,
    trigger: dict = DEFAULT_TRIGGER,
    tables: TableWriter | None = None,
) -> StreamJob:
    """Keep a running count current as serving table ``table``; checkpoint in ``out/_checkpoint``.

    ``tables`` stores each batch's changed rows; by default the write log ``out/table``.
    """
    spark = counts.sparkSession
    store = tables or log_tables(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        store("table", batch, batch_id)

    q = _start(counts, name, f"{out}/_checkpoint", trigger, write)
    return StreamJob(spark, [q], {"table": f"{out}/table"} if tables is None else {})


# ---- burst flags and the four serving tables -----------------------------------------------------

def running_counts_and_received(messages: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Cumulative edits per user and ingest second, and one row of NULL keys that counts all valid messages.

    A row without a time is never late, so that row also has the messages that the others drop. The counts
    are those of :func:`running_user_second_counts`: of whole seconds, one that ends within the delay
    is one that begins within a second more.
    """
    key = F.struct("username", F.col("ingest_ts").alias("edit_time"))
    all_messages = F.struct(F.lit(None).cast("string").alias("username"), F.lit(None).cast("timestamp").alias("edit_time"))
    keyed = parsed(messages, None).select(F.explode(F.array(key, all_messages)).alias("key")).select("key.*")
    return keyed.withWatermark("edit_time", f"{delay} 1 second").groupBy("username", "edit_time").agg(F.count(F.lit(1)).alias(COUNT))


def run_burst_flags(
    messages: DataFrame,
    out: str,
    threshold: int = 100,
    delay: str = DEFAULT_DELAY,
    trigger: dict = DEFAULT_TRIGGER,
    name: str = "burst_flags",
    tables: TableWriter | None = None,
) -> StreamJob:
    """Flag user seconds whose running count passes ``threshold``, across micro-batch boundaries.

    Each micro-batch stores the per-user, per-second counts it changed as ``user_seconds`` and
    those above the threshold as ``flags`` (by default write logs under ``out``). Counts only grow,
    so a key once flagged stays flagged and its latest row holds its final count. The log ``received``
    has the number of all valid messages; what is missing from the counts came too late.
    """
    spark = messages.sparkSession
    store = tables or log_tables(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts = batch.filter(F.col("edit_time").isNotNull())
            store("user_seconds", counts, batch_id)
            store("flags", activity.flag_bursts(counts, threshold), batch_id)
            files.write_batch(batch.filter(F.col("edit_time").isNull()).select(COUNT), f"{out}/received", batch_id)
        finally:
            batch.unpersist()

    def late() -> int:
        counted = _total(spark, f"{out}/user_seconds", ["username", "edit_time"], USER_SECOND_SCHEMA)
        return _total(spark, f"{out}/received", [], f"{COUNT} bigint") - counted

    q = _start(running_counts_and_received(messages, delay), name, f"{out}/_checkpoint", trigger, write)
    outputs = {t: f"{out}/{t}" for t in ("user_seconds", "flags")} if tables is None else {}
    return StreamJob(spark, [q], outputs, late if tables is None else None)


def running_distinct_revisions(messages: DataFrame) -> DataFrame:
    """Distinct revisions per user and ingest second over the whole stream, so that retries count once.

    The state keeps the revision ids of each user second, however late more may come.
    """
    second = parsed(messages, None).groupBy("username", F.col("ingest_ts").alias("edit_time"))
    return second.agg(F.size(F.collect_set("rev_id")).cast("bigint").alias(COUNT))


def run_unusual_users(
    messages: DataFrame,
    peaks: DataFrame,
    out: str,
    threshold: int = 100,
    trigger: dict = DEFAULT_TRIGGER,
    name: str = "unusual_users",
) -> StreamJob:
    """Alert on user seconds with more edits than the user ever made in a second before.

    ``peaks`` has the history, ``username, peak_count``; users without one are measured by ``threshold``. The log
    ``out/alerts`` has the alerts as counts change, each with the peak it passed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch.join(peaks, "username", "left").select("username", "edit_time", COUNT, "peak_count")
        unusual = known.filter(F.col(COUNT) > F.coalesce("peak_count", F.lit(threshold)))
        files.write_batch(unusual, f"{out}/alerts", batch_id)

    q = _start(running_distinct_revisions(messages), name, f"{out}/_checkpoint", trigger, write)
    return StreamJob(messages.sparkSession, [q], {"alerts": f"{out}/alerts"})


def running_user_and_second_counts(messages: DataFrame, delay: str | None = DEFAULT_DELAY) -> DataFrame:
    """Cumulative edits per (username, ingest second) and per ingest second, in one aggregation.

    Every message counts once under its username and once under a NULL username; rows with a NULL
    username are the per-second totals (valid usernames are never NULL). The ingest time stays the
    watermarked grouping column, so the state of closed seconds is dropped for both.
    """
    keyed = parsed(messages, delay).withColumn(
        "key_user", F.explode(F.array(F.col("username"), F.lit(None).cast("string")))
    )
    return (
        keyed.groupBy("key_user", _second())
        .agg(F.count(F.lit(1)).alias(COUNT))
        .select(F.col("key_user").alias("username"), F.col("second.start").alias("edit_time"), COUNT)
    )


def run_count_fanout(
    messages: DataFrame,
    out: str,
    threshold: int = 100,
    delay: str | None = DEFAULT_DELAY,
    trigger: dict = DEFAULT_TRIGGER,
    name: str = "fanout",
    tables: TableWriter | None = None,
) -> StreamJob:
    """Keep four serving tables current from one stream.

    ``user_seconds`` and ``flags`` (per user and second, and those above ``threshold``), ``totals``
    (edits per ingest second, tagged ``global_id = 'a'``) and ``users`` (per user). The first three
    come from one stateful aggregation (:func:`running_user_and_second_counts`) split in
    ``foreachBatch``. Per-user totals keep late messages, which the watermarked aggregation drops,
    so they are a second query over the same source with its own checkpoint.

    With ``delay`` None, every message counts however late it comes, and the state keeps all seconds.

    ``tables`` stores each batch's changed rows; by default write logs under ``out`` (see
    :func:`log_tables`), for a long-running job a keyed store such as
    :func:`editpulse.sinks.jdbc.upsert_tables`. Checkpoints stay under ``out``.
    """
    spark = messages.sparkSession
    store = tables or log_tables(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            per_user = batch.filter(F.col("username").isNotNull())
            store("user_seconds", per_user, batch_id)
            store("flags", activity.flag_bursts(per_user, threshold), batch_id)
            per_second = batch.filter(F.col("username").isNull()).select(
                "edit_time", COUNT, F.lit("a").alias("global_id")
            )
            store("totals", per_second, batch_id)
        finally:
            batch.unpersist()

    def write_users(batch: DataFrame, batch_id: int) -> None:
        store("users", batch, batch_id)

    counts = running_user_and_second_counts(messages, delay)
    q_counts = _start(counts, f"{name}_counts", f"{out}/_checkpoint", trigger, write)
    users = running_user_totals(messages)
    q_users = _start(users, f"{name}_users", f"{out}/_checkpoint_users", trigger, write_users)

    def late() -> int:
        return _total(spark, f"{out}/users", ["username"], USER_SCHEMA) - _total(spark, f"{out}/totals", ["edit_time"], TOTALS_SCHEMA)

    outputs = {t: f"{out}/{t}" for t in ("user_seconds", "flags", "totals", "users")} if tables is None else {}
    return StreamJob(spark, [q_counts, q_users], outputs, late if tables is None else None)


def run_batch_counts(messages: DataFrame, out: str, trigger: dict = DEFAULT_TRIGGER, name: str = "batch_counts") -> StreamJob:
    """Counts of each micro-batch alone, as a store that each batch overwrites key by key.

    Writes per-second totals, per user and second, and per user of every batch to ``out/<table>``.
    A second split over two batches ends with the later batch's partial count: the stored
    per-batch value, kept for comparison with the running counts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = edits.parse_stream_messages(batch).persist()
        try:
            files.write_batch(activity.edits_per_second(stamped), f"{out}/totals", batch_id)
            files.write_batch(activity.user_edits_per_second(stamped), f"{out}/user_seconds", batch_id)
            files.write_batch(activity.user_activity(stamped), f"{out}/users", batch_id)
        finally:
            stamped.unpersist()

    q = _start(messages, name, f"{out}/_checkpoint", trigger, write, mode="append")
    tables = {t: f"{out}/{t}" for t in ("totals", "user_seconds", "users")}
    return StreamJob(messages.sparkSession, [q], tables)


# ---- rejects, retries, late rows and preview -----------------------------------------------------

def run_quarantine(messages: DataFrame, out: str, trigger: dict = DEFAULT_TRIGGER, name: str = "quarantine") -> StreamJob:
    """Append every message that cannot be parsed, with its reason, to the Parquet table ``out/table``.

    The file sink records each batch in its log, so a restart never writes a reject twice.
    """
    rejects = edits.quarantine_bad_messages(messages)
    q = (
        rejects.writeStream.queryName(name)
        .format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**trigger)
        .start(f"{out}/table")
    )
    return StreamJob(messages.sparkSession, [q], {"table": f"{out}/table"})


DEDUP_SCHEMA = (
    "value binary, partition int, offset bigint, revision string, article_id bigint, rev_id bigint, "
    "article_title string, edit_ts timestamp, username string, user_id bigint, ingest_ts timestamp"
)
REJECT_SCHEMA = "partition int, offset bigint, value binary, reason string"
KAFKA_ORDER = ("timestamp", "partition", "offset")


def running_first_copies(messages: DataFrame, delay: str = DEFAULT_DELAY, order: tuple[str, ...] = KAFKA_ORDER) -> DataFrame:
    """Each sent message once, as its first copy in ``order``, with its bytes in ``value``.

    Copies have the same bytes and so the same ingest time. The state of a message is dropped after ``delay``,
    as are copies that come later still.
    """
    extra = tuple(c for c in order if c not in edits.STAMPED_EDIT_COLUMNS)
    stamped = edits.parse_stream_messages(messages, keep=("value", *extra)).withWatermark("ingest_ts", delay)
    first = F.min_by(F.struct(*edits.STAMPED_EDIT_COLUMNS), F.struct(*order)).alias("first")
    return stamped.groupBy("value", _second()).agg(first).select("value", "first.*")


def run_drop_retries(
    messages: DataFrame,
    out: str,
    delay: str = DEFAULT_DELAY,
    order: tuple[str, ...] = KAFKA_ORDER,
    trigger: dict = DEFAULT_TRIGGER,
    name: str = "drop_retries",
) -> StreamJob:
    """Keep the stream without producer retries as the log ``out/table``; see :func:`read_deduplicated`.

    ``order`` is the order of arrival: broker time, partition and offset for Kafka. A retry in a later
    micro-batch writes the first copy again, which changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        files.write_batch(batch, f"{out}/table", batch_id)

    q = _start(running_first_copies(messages, delay, order), name, f"{out}/_checkpoint", trigger, write)
    return StreamJob(messages.sparkSession, [q], {"table": f"{out}/table"})


def read_deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """The sent messages in a log of :func:`run_drop_retries`, each once, in the stamped-edit layout."""
    return read_latest(spark, path, ["value"], DEDUP_SCHEMA).select(*edits.STAMPED_EDIT_COLUMNS)


def run_late_rows(
    messages: DataFrame, out: str, delay: str = DEFAULT_DELAY, trigger: dict = DEFAULT_TRIGGER, name: str = "late_rows"
) -> StreamJob:
    """Keep what :func:`read_late_rows` needs: edits received per micro-batch, and the running counts."""

    def write_received(batch: DataFrame, batch_id: int) -> None:
        files.write_batch(activity.user_edits_per_second(edits.parse_stream_messages(batch)), f"{out}/received", batch_id)

    def write_counted(batch: DataFrame, batch_id: int) -> None:
        files.write_batch(batch, f"{out}/counted", batch_id)

    received = _start(messages, f"{name}_received", f"{out}/_checkpoint_received", trigger, write_received, mode="append")
    counts = running_user_second_counts(messages, delay)
    counted = _start(counts, f"{name}_counted", f"{out}/_checkpoint", trigger, write_counted)
    return StreamJob(messages.sparkSession, [received, counted], {t: f"{out}/{t}" for t in ("received", "counted")})


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    """User seconds of which the running counts miss messages: ``username, edit_time, received, counted, late``."""
    keys = ["username", "edit_time"]
    received = files.read_batches(spark, f"{out}/received", USER_SECOND_SCHEMA).groupBy(*keys).agg(F.sum(COUNT).alias("received"))
    counted = read_latest(spark, f"{out}/counted", keys, USER_SECOND_SCHEMA).withColumnRenamed(COUNT, "counted")
    both = received.join(counted, keys, "left").withColumn("counted", F.coalesce("counted", F.lit(0)))
    return both.withColumn("late", F.col("received") - F.col("counted")).filter(F.col("late") > 0)


def run_preview(messages: DataFrame, out: str, n: int = 10, trigger: dict = DEFAULT_TRIGGER, name: str = "preview") -> StreamJob:
    """Print ``n`` rows of every micro-batch at each step (raw, parsed, counts) and keep them.

    The printed rows also go to the write log ``out/table`` with the step name, so a person can
    look at them after the run.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = edits.parse_stream_messages(batch)
        steps = {
            "message": batch.select(F.col("value").cast("string").alias("text")),
            "edit": stamped.select(F.concat_ws(" ", "username", F.col("ingest_ts").cast("string"), "rev_id").alias("text")),
            "user_second_count": activity.user_edits_per_second(stamped).select(
                F.concat_ws(" ", "username", F.col("edit_time").cast("string"), COUNT).alias("text")
            ),
        }
        rows = None
        for step, df in steps.items():
            sample = df.limit(n).withColumn("step", F.lit(step))
            sample.show(n, truncate=False)
            rows = sample if rows is None else rows.unionByName(sample)
        files.write_batch(rows, f"{out}/table", batch_id)

    q = _start(messages, name, f"{out}/_checkpoint", trigger, write, mode="append")
    return StreamJob(messages.sparkSession, [q], {"table": f"{out}/table"})


def run_daily_counts_to_table(
    messages: DataFrame,
    out: str,
    replace_table: Callable[[DataFrame], None],
    delay: str = DEFAULT_DELAY,
    trigger: dict = DEFAULT_TRIGGER,
    name: str = "daily_user_counts",
) -> StreamJob:
    """Hand the full current daily per-user counts to ``replace_table`` after each micro-batch.

    The aggregation runs in complete mode: the state store keeps every (user, day) count and each
    micro-batch emits all of them, so no stored log is re-read. ``replace_table`` replaces a
    relational table's rows with them (for example :func:`editpulse.sinks.jdbc.replace_rows`, which
    keeps the table's definition). Complete mode keeps days the watermark has closed, so a late
    message of an open or closed day is still counted. The checkpoint is ``out/_checkpoint``.
    """
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch)

    q = _start(running_daily_user_counts(messages, delay), name, f"{out}/_checkpoint", trigger, write, mode="complete")
    return StreamJob(spark, [q], {})
