"""Physical plans: pruned scans, pushed filters, one shuffle per count, no Python, no full sorts."""

from __future__ import annotations

import re

from conftest import tables_dir
from editpulse.plans import dump, messages, serving

DATA = "sf0.01"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning|Exchange SinglePartition", plan))


def test_count_reads_one_column_with_pushed_prefix_and_shuffles_once(spark):
    plan = plan_of(dump.user_edits_by_edit_time(spark, tables_dir(DATA)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<value:string>" in scan
    assert "StringStartsWith(value,REVISION)" in scan
    assert exchanges(plan) == 1
    assert "partial_count" in plan


def test_parsing_splits_each_line_once(spark):
    plan = plan_of(messages.parse_stream_messages(spark, tables_dir(DATA)))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert all("split(" not in line for line in filters)
    assert plan.count("split(") == 1


def test_no_python_evaluation_in_batch_queries(spark):
    for query in (dump.user_rate_zscore_flags, dump.threshold_sweep, messages.user_avg_activity, serving.recent_per_user):
        plan = plan_of(query(spark, tables_dir(DATA)))
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan), query.__name__


def test_top_n_reports_do_not_sort_everything(spark):
    plan = plan_of(messages.dashboard_throughput(spark, tables_dir(DATA)))
    assert "TakeOrderedAndProject(limit=200" in plan
    assert "Exchange rangepartitioning" not in plan
    plan = plan_of(serving.dashboard_flag_table(spark, tables_dir(DATA)))
    assert "TakeOrderedAndProject(limit=5" in plan


def test_newest_per_user_is_limited_before_the_shuffle(spark):
    plan = plan_of(serving.recent_per_user(spark, tables_dir(DATA)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_store_reads_only_needed_columns(spark):
    plan = plan_of(serving.latest_flagged_user(spark, tables_dir(DATA)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<username:string,edit_time:string,edit_count:bigint,batch_id:bigint>" in scan


def test_runs_are_numbered_per_user_and_bucket(spark):
    for query in (dump.edit_sessions, dump.burst_episodes):
        plan = plan_of(query(spark, tables_dir(DATA)))
        windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
        assert windows, query.__name__
        first_level = [w for w in windows if "lag(" in w and "], [username#" in w and ", b#" in w]
        assert first_level, query.__name__


def test_counts_pre_aggregate_before_every_shuffle(spark):
    for query in (dump.user_peak_second, dump.editor_kind_per_day, messages.user_avg_activity, serving.cumulative_serving_counts):
        plan = plan_of(query(spark, tables_dir(DATA)))
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange hashpartitioning" in line:
                below = "\n".join(lines[i + 1 : i + 3])
                assert "HashAggregate" in below and "partial_" in below, (query.__name__, line)
