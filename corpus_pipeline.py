"""From raw documents to encoded training text: each stage works on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.exact_copies import mark_copies, text_digest
from editpulse.llm.language import UNKNOWN, label_languages, train
from editpulse.llm.mixing import mixed_passages
from editpulse.llm.similarity_join import similar_documents
from editpulse.llm.subwords import MODEL_FILE, encode
from editpulse.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a known language; those without letters, or mostly in no one language, go."""
    # Numbered names, so that no column has the name of a result.
    names = {c: c if c == "text" else f"column{i}" for i, c in enumerate(docs.columns)}
    found = label_languages(docs.toDF(*names.values()), train(docs), tuple(names.values()))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select(*[F.col(n).alias(c) for c, n in names.items()])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts."""
    marks = stored(mark_copies(docs), "marks")

    def same(other: DataFrame) -> Column:
        return (docs["doc_id"] == other["doc_id"]) & (text_digest(docs["text"]) == other["text_sha256"])

    dropped = marks.where("NOT kept").select("doc_id", "text_sha256")
    repeated = marks.where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("rows")).where("rows > 1").drop("rows")
    repeated = stored(repeated, "repeated")
    if repeated.isEmpty():
        return docs.join(dropped, same(dropped), "left_anti")
    # Rows that repeat both text and doc_id can't be told apart, so one of them is taken.
    gone = stored(dropped.unionByName(repeated), "gone")
    one_each = docs.join(repeated, same(repeated), "left_semi").withColumn("copy of", text_digest(F.col("text"))).dropDuplicates(["doc_id", "copy of"])
    return docs.join(gone, same(gone), "left_anti").unionByName(one_each.drop("copy of"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    others = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The passages of documents that the mix draws, each as often as it is drawn."""
    return mixed_passages(docs).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts as ids of the vocabulary in ``TOKENIZER_DIR``."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_to_weights),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
