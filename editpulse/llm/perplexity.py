"""Quality rules for documents, and a language model whose perplexity rejects odd ones.

The model predicts each character from the three before it, with modified Kneser-Ney smoothing. Spark
counts all four-character sequences of the corpus and derives every probability. Scoring looks them
up in arrays sorted by hash, a bounded part of the sequences at a time. Each language gets a lower and
an upper bound of perplexity: text far below repeats itself, text far above isn't prose in that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.arrays import BYTE_HASH, IN_WORD, mix, per_document, pieces, run_hashes, runs, sums, text_bytes, text_codes, windows, words
from editpulse.llm.tables import documents, read_documents, stored

ORDER = 4
# Scoring takes the sequences in parts of about this size, each sent to the executors on its own. A
# larger corpus has more parts, and its texts are read once for each.
PART_SEQUENCES = 4_000_000
# So many first bits of a hash have an entry in the index of a part.
HASH_BITS = 21
# Half width of a band in robust standard deviations, and the characters by which short texts are
# drawn towards the middle of their language.
BAND_DEVIATIONS = 8.0
PRIOR_CHARACTERS = 300
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Surrogates and private characters.
_SPARE_FROM, _SPARE = 0xD800, 0xF900 - 0xD800

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_COLUMNS = ["row", "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "surprise", "n_chars"]


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """True where a value occurs twice or more."""
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(hashes), bool)
    return twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes


def measure(texts: pa.Array) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated passages of each text.

    A line counts as repeated if it has a word and equals an earlier line; a passage is five words in
    a row that occur again in the text, the first time included.
    """
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    starts, ends, counts = words(data, offsets)
    in_words = sums(IN_WORD[data] & ((data & 0xC0) != 0x80), lengths)
    symbols = sums(_SYMBOLS[data], lengths)

    line_starts, line_ends = runs(data != 10, offsets)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    n_lines = per_document(line_starts, offsets)
    document = np.repeat(np.arange(len(n_lines), dtype=np.uint64), n_lines)
    lines = mix(run_hashes(BYTE_HASH[data], line_starts, line_ends) + document)
    new = np.zeros(len(lines), bool)
    new[np.unique(lines, return_index=True)[1]] = True

    passages, at = windows(run_hashes(BYTE_HASH[data], starts, ends), counts)
    document = np.repeat(np.arange(len(counts), dtype=np.uint64), np.maximum(counts - 4, 0))
    again = at[_repeats(mix(passages + document))]
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + 5, -1)
    repeated = sums(np.cumsum(change[:-1]) > 0, counts)
    return [counts, in_words, symbols, sums(~new, n_lines), repeated]


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each character its sequence, 16 bits for each of the last ``ORDER`` characters, and the text lengths.

    Before the text come zeros; capital letters stay. Code points above 16 bits take the places of surrogates and
    private characters, which texts hardly have; neighbours, such as emoji, have places of their own.
    """
    codes, offsets = text_codes(texts)
    codes = np.where(codes > 0xFFFF, _SPARE_FROM + codes % np.uint32(_SPARE), codes).astype(np.uint64)
    lengths = np.diff(offsets)
    place = np.arange(len(codes)) - np.repeat(offsets[:-1], lengths)
    packed = codes.copy()
    for back in range(1, ORDER):
        packed[back:] |= np.where(place[back:] >= back, codes[: len(codes) - back], np.uint64(0)) << np.uint64(16 * back)
    return packed, lengths


def count_sequences(docs: DataFrame) -> DataFrame:
    """(sequence, n): how often each sequence of ``ORDER`` characters occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for piece in pieces(batches, "text"):
            held.append(np.unique(_sequences(piece.column("text"))[0], return_counts=True))
            total += len(held[-1][0])
            if total > 4_000_000:
                held, total = [_added(held)], 0
        if held:
            sequences, n = _added(held)
            for at in range(0, len(sequences), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(sequences[part].view(np.int64)), pa.array(n[part])], ["sequence", "n"])

    return docs.select("text").mapInArrow(count, "sequence long, n long").groupBy("sequence").agg(F.sum("n").alias("n"))


def _added(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    sequences, counts = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(sequences)
    sequences, counts = sequences[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], sequences[1:] != sequences[:-1]])) if len(sequences) else np.zeros(0, int)
    return sequences[first], np.add.reduceat(counts, first).astype(np.int64) if len(first) else counts.astype(np.int64)


def kneser_ney(counts: DataFrame) -> DataFrame:
    """(sequence, value): the smoothed log probability of the last character of each sequence after the others.

    Shorter sequences count by the different characters seen before them, as the method asks.
    """
    levels = {ORDER: stored(counts, "sequences")}
    for size in range(ORDER - 1, 0, -1):
        shorter = levels[size + 1].select(_last("sequence", size).alias("sequence"))
        levels[size] = stored(shorter.groupBy("sequence").agg(F.count("*").alias("n")), "sequences")
    lower = None
    for size in range(1, ORDER + 1):
        rows = levels[size].withColumn("context", F.shiftrightunsigned("sequence", 16))
        rows = rows.withColumn("discount", _discount(rows))
        seen = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("backoff"))
        rows = rows.join(stored(seen, "contexts"), "context").withColumn("rest", _last("sequence", size - 1))
        rows = rows.withColumn("lower_p", F.lit(2.0**-16)) if lower is None else rows.join(lower, "rest")
        p = (F.col("n") - F.col("discount")) / F.col("total") + F.col("backoff") * F.col("lower_p")
        level = stored(rows.select("sequence", p.alias("p")), "level")
        lower = level.select(F.col("sequence").alias("rest"), F.col("p").alias("lower_p"))
    return level.select("sequence", F.log("p").alias("value"))


def _last(sequence: str, size: int) -> Column:
    """The last ``size`` characters of a sequence."""
    return F.col(sequence).bitwiseAND(F.lit((1 << (16 * size)) - 1))


def _discount(rows: DataFrame) -> Column:
    """What modified Kneser-Ney takes from a count: its own amount for 1, for 2, and for 3 or more."""
    n = [0, *rows.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()]
    y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
    amount = [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.1) if n[k] else k / 2 for k in (1, 2, 3)]
    return F.when(F.col("n") == 1, amount[0]).when(F.col("n") == 2, amount[1]).otherwise(amount[2])


class HashArray:
    """Values of sequences in order of their hashes, with the place where each beginning of a hash starts."""

    def __init__(self, sequences: np.ndarray, values: np.ndarray):
        hashes = mix(sequences.view(np.uint64))
        order = np.argsort(hashes)
        # A last entry that no sequence has keeps places after the end readable.
        self.hashes = np.append(hashes[order], np.uint64(0))
        self.values = np.append(values[order], 0.0).astype(np.float32)
        count = np.bincount((hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64), minlength=1 << HASH_BITS)
        self.begin = (np.cumsum(count) - count).astype(np.int32)
        self.deepest = int(count.max())

    def find(self, sequences: np.ndarray) -> np.ndarray:
        """Values of the sequences, all of which must be there."""
        wanted = mix(sequences)
        at = self.begin[(wanted >> np.uint64(64 - HASH_BITS)).astype(np.int64)]
        missing = np.flatnonzero(self.hashes[at] != wanted)
        for _ in range(1, self.deepest):
            at[missing] += 1
            missing = missing[self.hashes[at[missing]] != wanted[missing]]
        return self.values[at]


def load_part(model: DataFrame, part: int, parts: int) -> HashArray:
    """The sequences of the model that leave the remainder ``part`` when divided by ``parts``."""
    rows = model.where(F.pmod("sequence", F.lit(parts)) == part).toPandas()
    return HashArray(rows["sequence"].to_numpy(np.int64), rows["value"].to_numpy())


def surprise(texts: pa.Array, model: HashArray, part: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum over each text of the negative log probabilities of its characters in one part of the model, and its length."""
    sequences, lengths = _sequences(texts)
    own = np.flatnonzero(sequences.view(np.int64) % parts == part) if parts > 1 else slice(None)
    value = np.zeros(len(sequences))
    value[own] = model.find(sequences[own])
    return -sums(value, lengths), lengths


def judge(docs: DataFrame, deviations: float = BAND_DEVIATIONS) -> DataFrame:
    """Measures of each row, base_failed, perplexity and kept.

    base_failed marks texts with fewer than ``MIN_WORDS`` words or too many repeated passages; null
    counts as empty. kept is false for them and for texts whose perplexity per character is outside
    the band of their language: the median of the others, ``deviations`` robust standard deviations
    to each side. Short texts are drawn towards the median. Rows without lang have their own band. Rows that
    repeat a doc_id are judged one by one.
    """
    model = kneser_ney(count_sequences(docs))
    # An odd number of parts: remainders then depend on all characters of a sequence.
    parts = model.count() // PART_SEQUENCES | 1

    def run(part: int, array: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            total, n = surprise(piece.column("text"), array.value, part, parts)
            # The first part brings the measures, so that sums over all parts have them once.
            measures = [*measure(piece.column("text")), total, n] if part == 0 else [*[n * 0] * 5, total, n * 0]
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in _COLUMNS[:3]), *map(pa.array, measures)], [*_COLUMNS])

    lang = F.coalesce("lang", F.lit("")).alias("lang")
    schema = "row long, doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, surprise double, n_chars long"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    texts, context = docs.select("doc_id", lang, "text", F.monotonically_increasing_id().alias("row")), docs.sparkSession.sparkContext
    if parts > 1:
        texts = stored(texts, "texts")  # keeps the numbers of the rows
    scored = []
    for part in range(parts):
        array = context.broadcast(load_part(model, part, parts))
        scored.append(stored(texts.mapInArrow(partial(run, part, array), schema), "scored"))
        array.unpersist()
    rows = reduce(DataFrame.unionByName, scored)
    if parts > 1:
        rows = rows.groupBy(*_COLUMNS[:3]).agg(*[F.sum(c).alias(c) for c in _COLUMNS[3:]])
    rows = rows.withColumn("base_failed", failed)
    rows = stored(rows.withColumn("mean", F.col("surprise") / F.greatest("n_chars", F.lit(1))), "measured")
    quartiles = F.percentile_approx("mean", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(10000))
    bands = stored(rows.where(~F.col("base_failed")).groupBy("lang").agg(quartiles.alias("q")), "bands")
    spread = F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(0.02)) * deviations
    drawn = (F.col("mean") - F.col("q")[1]) * F.col("n_chars") / (F.col("n_chars") + PRIOR_CHARACTERS)
    inside = drawn.between(-spread, spread)
    return rows.join(bands, "lang", "left").select(
        "doc_id", *_COLUMNS[3:8], "base_failed", F.exp("mean").alias("perplexity"), (~F.col("base_failed") & inside).alias("kept")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and which ones to keep."""
    return judge(documents(read_documents(spark, tables_dir)))
