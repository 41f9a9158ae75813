"""Language identification with labelled spans for texts that mix languages.

Each word gets a score for every language from its letter trigrams. The script of a word narrows the
languages it can belong to. The best sequence of languages, where each switch costs a penalty
(Viterbi), labels the spans of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.arrays import mix, pieces, sums
from editpulse.llm.letters import SCRIPTS, Words, letter_words, script_table
from editpulse.llm.tables import documents, read_documents, stored

TRAINING_TEXTS = 2000
SWITCH_PENALTY = 30.0
UNKNOWN = "und"

_BUCKETS = 1 << 16
_OTHER_SCRIPT = -50.0
_SPANS = "spans array<struct<start:int,end:int,lang:string>>"


class LanguageModel(NamedTuple):
    """``scores``: log probability of each trigram bucket by language; ``possible``: script by language."""

    languages: list[str]
    scores: np.ndarray
    possible: np.ndarray


def train(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Trigram counts of about ``texts_per_language`` texts of each language, chosen by a hash of doc_id.

    ``labelled`` has doc_id, text and lang; rows without text or lang are left out.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    # Stored, Spark sees that it has a row a language, and leaves the texts where they are.
    share = stored(labelled.groupBy("lang").agg((F.lit(texts_per_language) / F.count("*")).alias("share")), "shares")
    chosen = labelled.join(share, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    counts = chosen.select("text", "lang").mapInArrow(_count_trigrams, "lang string, bucket int, n long")
    counts = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # at most one row a bucket and language
    languages = sorted(counts["lang"].unique())
    table = np.zeros((_BUCKETS + len(SCRIPTS), len(languages)))
    table[counts["bucket"], counts["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] = counts["n"]
    trigrams, scripts = table[:_BUCKETS] + 0.5, table[_BUCKETS:]
    possible = scripts >= 0.01 * scripts.sum(axis=0)
    possible[~possible.any(axis=1)] = True
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), possible)


def _trigrams(words: Words) -> np.ndarray:
    """Bucket of the three characters around each letter; a word's edges count as characters."""
    here = words.letters.astype(np.uint64)
    before, after = np.zeros_like(here), np.zeros_like(here)
    before[1:], after[:-1] = here[:-1], here[1:]
    inner = words.offsets[(words.offsets > 0) & (words.offsets < len(here))]
    before[inner], after[inner - 1] = 0, 0
    letters = here > 0
    packed = (before[letters] << np.uint64(42)) | (here[letters] << np.uint64(21)) | after[letters]
    return (mix(packed) >> np.uint64(48)).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for piece in pieces(batches, "text"):
        langs = np.array(piece.column("lang").to_pylist(), object)
        for lang in set(langs):
            words = letter_words(piece.column("text").filter(pa.array(langs == lang)))
            total = totals.setdefault(lang, np.zeros(_BUCKETS + len(SCRIPTS), np.int64))
            total[:_BUCKETS] += np.bincount(_trigrams(words), minlength=_BUCKETS)
            scripts = script_table()[np.minimum(words.letters[words.letters > 0], 0xFFFF)]
            total[_BUCKETS:] += np.bincount(scripts, minlength=len(SCRIPTS))
    for lang, total in totals.items():
        buckets = np.flatnonzero(total)
        columns = [pa.array([lang] * len(buckets), pa.string()), pa.array(buckets.astype(np.int32)), pa.array(total[buckets])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Score of each word (row) in each language (column)."""
    per_letter = model.scores[_trigrams(words)]
    lengths = words.ends - words.starts
    scores = np.add.reduceat(per_letter, np.cumsum(lengths) - lengths, axis=0).astype(np.float64)
    script = script_table()[np.minimum(words.letters[words.starts], 0xFFFF)]
    return scores + np.where(model.possible[script], 0.0, _OTHER_SCRIPT)


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language of each word on the best path of its document, where a switch costs ``penalty``."""
    document = np.repeat(np.arange(len(counts)), counts)
    total = np.stack([sums(s, counts) for s in scores.T], axis=1)
    main = total.argmax(axis=1)
    path = main[document]
    # A stretch in another language must gain more than a switch. Where no stretch does, the main
    # language is the best path. Sums restart below all earlier ones, so the running minimum does, too.
    gain = scores - scores[np.arange(len(scores)), path][:, None]
    span = 2 * np.abs(gain).sum(axis=0).max() + 1
    mixed = np.zeros(len(counts), bool)
    ends = np.cumsum(counts)
    for g in gain.T:
        level = np.cumsum(g)
        begin = np.repeat(np.append(0.0, level)[ends - counts], counts)
        level = level - begin - document * span
        lowest = np.minimum(np.minimum.accumulate(level), -document * span)
        mixed[document[level - lowest > penalty]] = True
    for i in np.flatnonzero(mixed):
        path[ends[i] - counts[i] : ends[i]] = _viterbi(scores[ends[i] - counts[i] : ends[i]], penalty)
    return path


def _viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    n_languages = scores.shape[1]
    languages = range(n_languages)
    value = [0.0] * n_languages
    came_from = []
    for row in scores.tolist():
        top = max(languages, key=value.__getitem__)
        switched = value[top] - penalty
        came_from.append([top if switched > value[k] else k for k in languages])
        value = [max(value[k], switched) + row[k] for k in languages]
    path = np.zeros(len(scores), np.int64)
    at = max(languages, key=value.__getitem__)
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came_from[i][at]
    return path


def label_languages(docs: DataFrame, model: LanguageModel, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of each row with lang_pred, score and spans.

    lang_pred is the language of most letters and score its share of them; spans are (start, end,
    lang) in code points. Texts that are null or have no letter are ``und`` with score 0, and so is
    everything if the model knows no language. Of languages with equally many letters, the first by name counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = _label(piece.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in columns), *found], [*columns, "lang_pred", "score", "spans"])

    rows = docs.select(*columns, *({"text"} - set(columns)))
    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns)
    return rows.mapInArrow(label, f"{kept}, lang_pred string, score double, {_SPANS}")


def _label(texts: pa.Array, model: LanguageModel) -> list[pa.Array]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
    words = letter_words(texts)
    n, languages = len(texts), len(model.languages)
    if not len(words.starts) or not languages:
        empty = pa.ListArray.from_arrays(pa.array(np.zeros(n + 1, np.int32)), pa.array([], span))
        return [pa.array([UNKNOWN] * n), pa.array(np.zeros(n)), empty]
    path = best_path(word_scores(words, model), words.counts)
    document = np.repeat(np.arange(n), words.counts)
    letters = np.bincount(document * languages + path, words.ends - words.starts, n * languages).reshape(n, languages)
    total = letters.sum(axis=1)
    names = np.array([*model.languages, UNKNOWN], object)
    best = np.where(total > 0, letters.argmax(axis=1), languages)
    first = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (document[1:] != document[:-1])]))
    last = np.append(first[1:], len(path)) - 1
    begin = words.offsets[document[first]]
    values = [(words.starts[first] - begin).astype(np.int32), (words.ends[last] - begin).astype(np.int32), names[path[first]]]
    spans = pa.StructArray.from_arrays([pa.array(v) for v in values], fields=list(span))
    ends = np.searchsorted(document[first], np.arange(n + 1)).astype(np.int32)
    score = letters.max(axis=1) / np.maximum(total, 1)
    return [pa.array(names[best], pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(ends), spans)]


def held_out(part: int, parts: int) -> Column:
    """True for the documents whose doc_id falls in one of ``parts`` parts, which training leaves out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is kept out of training."""
    docs = documents(read_documents(spark, tables_dir))
    found = label_languages(docs, train(docs.where(~held_out(1, 3))))
    return found.select("doc_id", held_out(1, 3).alias("held_out"), "lang_pred", "score", "spans")
