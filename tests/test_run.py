"""The command-line runner writes a query's result as Parquet."""

from __future__ import annotations

import os
import tempfile

from conftest import tables_dir
from editpulse import run
from editpulse.plans import dump


def test_runner_writes_the_query_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "result")
    run.main(["editpulse.plans.dump:edits_per_edit_second", tables_dir("sf0.001"), out,
              "--conf", "spark.sql.shuffle.partitions=8"])
    written = spark.read.parquet(out)
    want = dump.edits_per_edit_second(spark, tables_dir("sf0.001"))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, want.collect()))
