"""Laws the results obey on whole data sets: partitions of the input and sums that must agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from editpulse.functions import lines as L
from editpulse.plans import dump, messages, serving
from editpulse.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    return tables_dir(request.param)


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_edits_and_rejects_partition_revision_lines(spark, data):
    rev = tables.dump_lines(spark, data).filter(L.is_revision_line("value")).count()
    assert dump.typed_edit_events(spark, data).count() + dump.quarantine_bad_lines(spark, data).count() == rev


def test_parsed_and_rejected_messages_partition_the_stream(spark, data):
    n = tables.edit_messages(spark, data).count()
    assert messages.parse_stream_messages(spark, data).count() + messages.quarantine_bad_messages(spark, data).count() == n


def test_dump_counts_sum_to_valid_edits(spark, data):
    n = dump.typed_edit_events(spark, data).count()
    assert total(dump.user_edits_by_edit_time(spark, data), "edit_count") == n
    assert total(dump.edits_per_edit_second(spark, data), "edit_count") == n
    assert total(dump.user_and_time_counts(spark, data), "n") == 2 * n
    assert total(dump.batch_flag_bursts(spark, data, threshold=None), "edit_count") == n
    assert total(dump.edit_sessions(spark, data), "edits") == n


def test_stream_counts_sum_to_valid_messages(spark, data):
    n = messages.parse_stream_messages(spark, data).count()
    per_user_second = messages.user_edits_per_second(spark, data)
    assert total(per_user_second, "edit_count") == n
    assert total(messages.user_activity(spark, data), "edit_count") == n
    assert total(messages.user_edits_per_day(spark, data), "edit_count") == n
    summed = per_user_second.groupBy("edit_time").agg(F.sum("edit_count").alias("edit_count"))
    per_second = messages.edits_per_second(spark, data)
    assert summed.exceptAll(per_second).count() == 0 and per_second.exceptAll(summed).count() == 0


def test_token_counts_sum_to_spaces_plus_lines(spark, data):
    rev = tables.dump_lines(spark, data).filter(L.is_revision_line("value"))
    spaces = total(rev.select((F.length("value") - F.length(F.replace("value", F.lit(" "), F.lit("")))).alias("s")), "s")
    assert total(dump.token_counts(spark, data), "n") == spaces + rev.count()


def test_flags_are_a_subset_of_counts(spark, data):
    counts = dump.user_edits_by_edit_time(spark, data)
    for t in (1, 2, 5):
        flags = dump.batch_flag_bursts(spark, data, threshold=t)
        assert flags.exceptAll(counts).count() == 0
        assert flags.count() == counts.filter(F.col("edit_count") > t).count()


def test_serving_store_has_one_row_per_written_key(spark, data):
    writes = tables.user_second_writes(spark, data)
    keys = writes.select("username", "edit_time").distinct().count()
    assert serving.resolve_serving_counts(spark, data).count() == keys
    assert serving.cumulative_serving_counts(spark, data).count() == keys
    recent = serving.recent_per_user(spark, data, n=3)
    assert recent.groupBy("username").count().filter(F.col("count") > 3).count() == 0
