"""Sources and sinks round trips, dashboard reports, and the error bounds of the sketches."""

from __future__ import annotations

import bz2
import datetime as dt
import glob
import gzip
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from editpulse.operators import reports, sketches
from editpulse.plans import dump, messages
from editpulse.sinks import files

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_text_chunks_hold_at_most_the_cap(spark):
    df = spark.range(25).select(F.concat(F.lit("REVISION "), F.col("id").cast("string")).alias("value")).coalesce(1)
    out = os.path.join(tempfile.mkdtemp(prefix="chunks-"), "out")
    files.write_text_chunks(df, out, max_rows=10)
    sizes = sorted(sum(1 for _ in open(p)) for p in glob.glob(f"{out}/part-*"))
    assert sizes == [5, 10, 10]


def _flags(spark, rows):
    return spark.createDataFrame(rows, "username string, edit_timestamp timestamp, editcount int")


@pytest.mark.parametrize(
    "values,expected,lo,hi",
    [
        ([1, 2, 3, 5], [1, 0, 1, 0, 0, 1, 0, 0, 0, 1], 1.0, 5.0),
        ([1] * 10, [0, 0, 0, 0, 0, 10, 0, 0, 0, 0], 0.5, 1.5),
    ],
)
def test_histogram_edges(spark, values, expected, lo, hi):
    df = spark.createDataFrame([(v,) for v in values], "edit_count bigint")
    got = reports.count_histogram(df).orderBy("bin").collect()
    assert [r.n for r in got] == expected
    assert got[0].bin_lo == pytest.approx(lo) and got[-1].bin_hi == pytest.approx(hi)


def test_histogram_leaves_out_missing_counts(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "edit_count bigint")
    got = reports.count_histogram(df).orderBy("bin").collect()
    assert [r.n for r in got] == [1, 0, 0, 0, 0, 0, 0, 0, 0, 1]


def test_histogram_of_nothing_is_empty(spark):
    assert reports.count_histogram(spark.createDataFrame([], "edit_count bigint")).count() == 0


def test_series_bounds(spark):
    empty = reports.series_bounds(spark.createDataFrame([], "edit_count bigint")).first()
    assert (empty.lo, empty.hi) == (0.0, 50.0)
    some = reports.series_bounds(spark.createDataFrame([(3,), (100,)], "edit_count bigint")).first()
    assert (some.lo, some.hi) == (0.0, pytest.approx(130.0))


def test_latest_flags_order_and_short_results(spark):
    rows = [
        ("b", "2024-03-04 08:00:02", 150, 1),
        ("a", "2024-03-04 08:00:02", 120, 1),
        ("c", "2024-03-04 08:00:01", 101, 1),
        ("c", "2024-03-04 08:00:01", 90, 2),
        ("d", "2024-03-04 08:00:03", 100, 1),
    ]
    writes = spark.createDataFrame(rows, "username string, edit_time string, edit_count bigint, batch_id bigint")
    store = reports.resolve_serving_counts(writes)
    got = [(r.username, r.edit_time) for r in reports.latest_flags(store, 100, 5).collect()]
    assert got == [("a", "2024-03-04 08:00:02"), ("b", "2024-03-04 08:00:02")]
    assert reports.latest_flagged_user(store).first().username == "a"
    assert reports.lookup_user(store, "a'; DROP TABLE x; --").count() == 0


def test_sketch_error_bounds_against_exact(spark):
    base = tables_dir("sf0.01")
    stamped = messages.stamped_edits(spark, base)
    est = {r.minute: r.editors_estimate for r in messages.approx_distinct_editors_per_minute(spark, base).collect()}
    exact = {
        r.minute: r.n
        for r in stamped.groupBy(F.date_trunc("minute", "ingest_ts").alias("minute"))
        .agg(F.count_distinct("username").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    counts = [r.edit_count for r in dump.user_edits_by_edit_time(spark, base).collect()]
    n = len(counts)
    for r in dump.approx_count_quantiles(spark, base).collect():
        assert sum(c <= r.value for c in counts) >= (r.p - 0.01) * n
        assert sum(c < r.value for c in counts) <= (r.p + 0.01) * n

    true = {r.username: r.edit_count for r in messages.user_activity(spark, base).collect()}
    total = sum(true.values())
    k, e = 20, 0.001
    got = {r.username: r.est_count for r in sketches.heavy_hitter_users(stamped, k).collect()}
    kth = sorted(true.values(), reverse=True)[k - 1]
    assert len(got) <= k
    assert all(abs(got[u] - true[u]) <= e * total for u in got)
    assert all(u in got for u, c in true.items() if c > kth + 2 * e * total)
    assert not any(true[u] < kth - 2 * e * total for u in got)


def test_lookup_user_matches_names_exactly(spark):
    composed, decomposed = "Zo\u00eb_Kandor", "Zoe\u0308_Kandor"
    # Made-up store rows, including a name with quotes.
    rows = [(composed, "2024-03-04 08:00:01", 3, 1), (decomposed, "2024-03-04 08:00:02", 4, 1),
            ("O'Brien \"x\"", "2024-03-04 08:00:03", 5, 1), ("zo\u00eb_kandor", "2024-03-04 08:00:04", 6, 1)]
    store = reports.resolve_serving_counts(
        spark.createDataFrame(rows, "username string, edit_time string, edit_count bigint, batch_id bigint")
    )
    assert [r.edit_count for r in reports.lookup_user(store, composed).collect()] == [3]
    assert [r.edit_count for r in reports.lookup_user(store, decomposed).collect()] == [4]
    assert [r.edit_count for r in reports.lookup_user(store, "O'Brien \"x\"").collect()] == [5]
    assert reports.lookup_user(store, " " + composed).count() == 0
