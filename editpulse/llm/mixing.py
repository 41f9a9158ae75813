"""Mix sources to target weights: fixed-length blocks of words dealt to output shards.

The words of each source, its documents in a fixed order, are cut into blocks of equal length. Every
output shard draws how many blocks it takes from each source. The draws of a source are numbered
over all shards, a pseudorandom permutation maps each number to a block, and documents receive what
was taken from their blocks. A source asked for more than it has starts again with another
permutation, so repeats are even. The mix itself is the text of the drawn blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from editpulse.llm.arrays import mix, pieces, text_bytes, words
from editpulse.llm.tables import read_documents, stored

BLOCK_WORDS = 256
SHARD_BLOCKS = 1024
MAX_PASSES = 3
WEIGHTS = (1, 2, 3)
SEED = 20240501
# About so many documents are put in order, and their words summed up, in one task.
BUCKET_ROWS = 50_000


def n_words(text: str) -> Column:
    """White-space separated words of a column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """(source, source_size, target): the words each source should give, from (source, source_size).

    Sources in code-point order, null last, have the weights in turn and share the words of all
    sources. A target stops at ``max_passes`` times its source; the excess is shared out again by
    weight among the others, until no target is above its limit.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")  # one row a source
    place = (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1).cast("int")
    rows = stored(sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place)), "weights")
    limit = F.col("source_size") * max_passes
    total, weight = rows.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    share, full = total / max(weight, 1), 0
    while True:
        over = rows.where(F.col("weight") * F.lit(share) > limit)
        n, used, their_weight = over.agg(F.count("*"), F.sum(limit), F.sum("weight")).first()
        if n == full or their_weight == weight:
            return rows.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(share)).cast("double").alias("target"))
        share, full = (total - used) / (weight - their_weight), n


def permute(position: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..size-1, one for each ``key``, puts each position.

    A four-round Feistel network permutes the next power of four; results outside are sent through
    it again until they fall inside.
    """
    size, key, at = (np.asarray(x).astype(np.uint64) for x in (size, key, position))
    half = np.ceil(np.log2(np.maximum(size, 2).astype(float)) / 2 + 1e-9).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(at))
    while len(todo):
        left, right = at[todo] >> half[todo], at[todo] & low[todo]
        for step in range(4):
            left, right = right, left ^ (mix(right + key[todo] * np.uint64(4) + np.uint64(step)) & low[todo])
        at[todo] = (left << half[todo]) | right
        todo = todo[at[todo] >= size[todo]]
    return at.astype(np.int64)


def draw_blocks(targets: DataFrame, seed: int = SEED, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The mix itself: (shard, source, block), one row for each block that an output shard takes.

    ``targets`` has source, source_size, target and blocks. Whole expected blocks of a shard are
    taken as they are and only the fractions are drawn, as multinomial counts, so sources stay close
    to their targets. What a source would give beyond ``MAX_PASSES`` passes is left out.
    """
    expected = targets.where("blocks > 0").withColumn("expected", F.col("target") * F.col("blocks") / F.col("source_size"))
    total = expected.agg(F.sum("expected")).first()[0] or 0
    shards = max(1, round(total / shard_blocks))

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", na_position="last")
        share = rows["expected"].to_numpy() / shards
        whole = np.floor(share)
        rest = share - whole
        chance = np.random.default_rng([seed, int(rows["shard"].iloc[0])])
        # A fraction of a block left over by all sources together is a block by that chance.
        n = int(rest.sum() + chance.random())
        drawn = chance.multinomial(n, rest / rest.sum()) if rest.sum() > 0 else 0
        return pd.DataFrame({"shard": rows["shard"], "source": rows["source"], "blocks": rows["blocks"], "n": (whole + drawn).astype("int64")})

    @F.pandas_udf("long")
    def permuted(position: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permute(position.to_numpy(), size.to_numpy(), key.to_numpy()))

    by_shard = expected.select("source", "blocks", "expected", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    counts = by_shard.groupBy("shard").applyInPandas(draw, "shard int, source string, blocks long, n long")
    until = F.sum("n").over(Window.partitionBy("source").orderBy("shard"))
    numbers = (
        counts.withColumn("until", until)
        .where("n > 0")
        .select("shard", "source", "blocks", F.explode(F.expr("sequence(until - n, until - 1)")).alias("number"))
        .where(F.col("number") < F.col("blocks") * MAX_PASSES)
    )
    key = F.xxhash64(F.lit(seed), "source", F.expr("number div blocks"))
    return numbers.select("shard", "source", permuted(F.expr("number % blocks"), "blocks", key).alias("block"))


def _blocks_of_documents(docs: DataFrame, seed: int, block_words: int, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Parts of documents by block, with the columns in ``keep``, and the targets of the sources.

    A part has doc_id, source, size, start, the words from ``first_word`` to before ``end_word`` that
    lie in the block, and ``times``: how often the mix takes the block, null for never.
    """
    sizes = stored(docs.select("doc_id", "source", n_words("text").alias("size"), *keep), "sizes")
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    targets = stored(source_targets(by_source).withColumn("blocks", blocks), "targets")

    cut = F.expr(f"explode_outer(IF(size > 0, sequence(start div {block_words}, (start + size - 1) div {block_words}), NULL))")
    spans = _in_order(sizes).select("*", cut.alias("block")).alias("s")
    times = draw_blocks(targets, seed).groupBy("source", "block").agg(F.count("*").alias("times")).alias("t")
    first = F.expr(f"greatest(s.block * {block_words} - start, 0L)").alias("first_word")
    end = F.expr(f"least((s.block + 1) * {block_words} - start, size)").alias("end_word")
    parts = spans.join(times, F.expr("s.source <=> t.source AND s.block = t.block"), "left")
    return parts.select("doc_id", "s.source", "size", "start", first, end, "times", *keep), targets


def mix_sources(docs: DataFrame, seed: int = SEED, block_words: int = BLOCK_WORDS) -> DataFrame:
    """doc_id, size, source_size, target and taken (words the mix takes, repeats counted) per document.

    Null texts have no words and give none; documents without a source are a source of their own.
    The same rows and seed give the same mix. No document gives more than ``MAX_PASSES`` times its
    words.
    """
    parts, targets = _blocks_of_documents(docs, seed, block_words)
    words_taken = F.coalesce(F.sum(F.expr("(end_word - first_word) * times")), F.lit(0)).alias("taken")
    taken = parts.groupBy("doc_id", "source", "size", "start").agg(words_taken).alias("d")
    return taken.join(targets.alias("g"), F.expr("d.source <=> g.source")).select("doc_id", "size", "source_size", "target", "taken")


def mixed_passages(docs: DataFrame, seed: int = SEED, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The text of the mix that :func:`mix_sources` counts: a row for each document in each drawn block, repeats included.

    Rows have the columns of ``docs``, with only the words from ``first_word`` to before ``end_word`` as their
    text, and these two, unless ``docs`` has columns of that name. Each row of ``docs`` is drawn on its own, even
    if it repeats another or its doc_id.
    """
    # All columns travel in one, so that their names can't clash with the others here. Numbers are only the same
    # for all later steps once they are written.
    numbered = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("own"), F.monotonically_increasing_id().alias("row"))
    numbered = stored(numbered.withColumn("own", F.col("own").dropFields("text")), "numbered")
    parts, _ = _blocks_of_documents(numbered, seed, block_words, ("row",))
    drawn = F.collect_list(F.struct("first_word", "end_word", "times")).alias("drawn")
    drawn = stored(parts.where("times > 0").groupBy("row").agg(drawn), "drawn")
    rows = numbered.join(drawn, "row").select("text", "own", "drawn")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            data, offsets = text_bytes(piece.column("text"))
            starts, ends, counts = words(data, offsets)
            parts = piece.column("drawn")
            first, end, times = (parts.flatten().field(i).to_numpy() for i in range(3))
            row = np.repeat(np.arange(len(parts)), parts.value_lengths().to_numpy())
            row, first, end = (np.repeat(x, times) for x in (row, first, end))
            before = (np.cumsum(counts) - counts)[row]
            texts = [data[a:b].tobytes() for a, b in zip(starts[before + first], ends[before + end - 1])]
            columns = [pa.array(texts, pa.binary()).cast(pa.string()), piece.column("own").take(pa.array(row)), pa.array(first), pa.array(end)]
            yield pa.RecordBatch.from_arrays(columns, ["text", "own", "first_word", "end_word"])

    places = [StructField(c, LongType()) for c in ("first_word", "end_word")]
    passages = rows.mapInArrow(cut, StructType([rows.schema["text"], rows.schema["own"], *places]))
    own = [F.col("text") if c == "text" else F.col("own").getField(c).alias(c) for c in docs.columns]
    return passages.select(*own, *[p.name for p in places if p.name not in docs.columns])


def _in_order(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``start``, the words of the same source before each document.

    Sums run within buckets of a source and over the buckets, so that no task needs all rows of a source.
    """
    buckets = max(1, -(-sizes.count() // BUCKET_ROWS))
    rows = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    earlier = Window.partitionBy("source").orderBy("bucket")
    before = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = before.select("source", "bucket", (F.sum("words").over(earlier) - F.col("words")).alias("before"))
    within = Window.partitionBy("source", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("words", F.sum("size").over(within)).alias("r")
    same = F.expr("r.source <=> b.source AND r.bucket = b.bucket")
    return rows.join(before.alias("b"), same).select("r.*", F.expr("before + r.words - size").alias("start")).drop("bucket", "words")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to weights 1, 2, 3 takes."""
    return mix_sources(read_documents(spark, tables_dir))
