"""Session helpers: the shared folder for checkpoints."""

from __future__ import annotations

from pyspark.sql import functions as F

from editpulse import session


def test_shared_folder_comes_from_the_session(spark):
    folder = session.shared_dir(spark)
    assert folder == (spark.conf.get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()).rstrip("/")
    a, b = session.scratch_path(spark, "x"), session.scratch_path(spark, "x")
    assert a != b and a.startswith(folder) and b.startswith(folder)


def test_materialize_cuts_lineage(spark):
    df = spark.range(10).withColumn("y", F.col("id") * 2)
    done = session.materialize(df)
    assert done.count() == 10
    assert "Project" not in done._jdf.queryExecution().optimizedPlan().toString()
