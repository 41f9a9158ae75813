"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from editpulse.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps then read the written table, on whichever executors are left, instead of
    computing it again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(df: DataFrame) -> DataFrame:
    """Only the columns of documents, so that further columns of any name can't clash with an operator's own."""
    return df.select("doc_id", "text", *[c for c in ("lang", "source") if c in df.columns])


def read_documents(spark, tables_dir: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
