"""The hash tree against one that is built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from editpulse.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node int, pos int, path string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def levels_above(nodes):
    """All levels of a tree from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, at):
    out = []
    for level in levels[:-1]:
        run = level[at // 8 * 8 : at // 8 * 8 + 8]
        out += run[: at % 8] + run[at % 8 + 1 :]
        at //= 8
    return out


def expected(rows):
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append(row)
    order = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: levels_above([leaf_of(r) for r in sorted(by_lang[lang], key=lambda r: (r[0], leaf_of(r)))]) for lang in order}
    top = levels_above([trees[lang][-1][0] for lang in order])
    out = []
    for k, lang in enumerate(order):
        for at, leaf in enumerate(trees[lang][0]):
            proof = siblings(trees[lang], at) + siblings(top, k)
            out.append((leaf, trees[lang][-1][0], top[-1][0], h(*proof)))
    return sorted(out)


def documents(languages):
    """Rows of each language, as many as asked for, with nulls, long texts and repeated rows among them."""
    rows = []
    for lang, n in languages.items():
        rows += [(len(rows) + i, None if i % 5 == 0 else f"s{i}", lang, None if i % 7 == 0 else i, None if i % 11 == 3 else f"Text {i} é" * i) for i in range(n)]
    return rows + rows[:1] + [(rows[0][0], "other", *rows[0][2:])] if len(rows) > 9 else rows


@pytest.mark.parametrize(
    "languages",
    [{"en": 1}, {"en": 8}, {"en": 9}, {"en": 150, None: 1, "de": 17, "é": 2}, {f"l{i:02}": 1 + i % 3 for i in range(20)}, {"a": 1, "b": 1}],
)
def test_equals_a_tree_in_plain_python(spark, languages):
    rows = documents(languages)
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA).repartition(5)
    found = merkle.with_proofs(docs, keep=("pos", "path"))
    folded = merkle.fold(F.col("leaf"), F.col("siblings")).alias("folded")
    got = found.select("leaf", "subroot", "root", merkle.proof_digest(F.col("siblings")), folded, "pos", "path").collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)
    assert all(r.folded == r.root and (r.pos, r.path) == (2, "x") for r in got)


def test_changed_documents_fail(spark):
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in documents({"en": 30, "de": 3})], SCHEMA)
    docs = docs.withColumn("received", merkle.leaf_digest(text=F.when(F.col("doc_id") == 4, "changed").otherwise(F.col("text"))))
    found = merkle.with_proofs(docs, keep=("received",))
    failed = found.where(merkle.fold(F.col("received"), F.col("siblings")) != F.col("root"))
    assert [r.doc_id for r in failed.collect()] == [4]


def test_no_documents(spark):
    assert merkle.with_proofs(spark.createDataFrame([], SCHEMA)).collect() == []
