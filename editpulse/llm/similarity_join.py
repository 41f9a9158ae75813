"""Self-join of documents on the Jaccard similarity of their five-word shingles.

The global order of all shingles, by hash, is cut into ranges. Each range finds on its own which of
its shingles two or more different texts share; a text can only be similar to another if enough of
its shingles are shared at all, which rules out most documents before any pair exists. For the
pairs that remain, each fragment of the order counts its part of the overlap, and the parts are
summed per pair. Such pairs are only made until every component is connected; all links of a text are
then counted within its component, between blocks of texts, without a row for any pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.arrays import mix, pieces, shingle_sets
from editpulse.llm.components import connected_components
from editpulse.llm.tables import documents, read_documents, stored

MIN_PERCENT = 75
# Shingles of one range of the order: what a task holds in memory at a time.
RANGE_SHINGLES = 3_000_000
# The order is fitted on about so many texts; a shingle in FREQUENT_IN of them counts as frequent.
ORDER_SAMPLE_TEXTS = 4_000
FREQUENT_IN = 8
FRAGMENT_BITS = 2
# So many pairs for each row of the index are compared at once; with more, leaders come first.
PAIRS_PER_ROW = 4
# Further leaders go on while a round leaves at most this share of the pairs.
WORTH_A_ROUND = 0.9
# Links are counted between two blocks of texts at a time. A block has at most about so many texts and
# shingles; a component with fewer is cut, too, so that several tasks share its work.
BLOCK_TEXTS = 1_000
BLOCK_SHINGLES = 1_000_000
SHARED_BLOCK_TEXTS = 64
SHARED_BLOCKS = 32
# Frequent shingles come after all others, by the texts of the sample that have them.
_FREQUENT = np.int32(2**30)


def similar_documents(docs: DataFrame, min_percent: int = MIN_PERCENT, with_links: bool = False) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links) per document.

    Two documents link when 100 * shared shingles >= ``min_percent`` * all their shingles. Null and
    blank texts have no shingles and link with nothing; texts of one to four words have one. Texts
    with equal sets are compared once. The result is exact: frequent shingles are only taken later
    in the order, never left out. ``with_links`` adds n_links: how many different other texts a
    document links with, where texts with equal sets count as one.
    """
    docs = documents(docs)
    sets = stored(docs.select("doc_id", "text").mapInArrow(_set_keys, "doc_id long, n_shingles long, set_key long"), "sets")
    classes = stored(
        sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n")),
        "classes",
    )
    members = _with_enough_shared(docs, classes, min_percent)
    roots = connected_components(_links(members, min_percent))
    nodes = classes.select("set_key", "node").join(roots, "node", "left")
    columns = ["doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")]
    if with_links:
        nodes = nodes.join(_count_links(members, roots, min_percent), "node", "left")
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return sets.join(nodes, "set_key", "left").select(*columns)


def _set_key(shingles: np.ndarray) -> int:
    """Identity of a set of shingles, whatever their order; 0 for the empty set."""
    if not len(shingles):
        return 0
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))]))[0].view(np.int64))


def _set_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        sets = shingle_sets(piece.column("text"))
        columns = [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_key, sets), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key"])


def _frequent_shingles(docs: DataFrame, classes: DataFrame, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in at least ``FREQUENT_IN`` of about ``ORDER_SAMPLE_TEXTS`` different texts, sorted, and in how many.

    At most a fixed share of the sample's shingles qualifies, so the list stays small at any size.
    """

    def shingles(batches):
        for piece in pieces(batches, "text"):
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(piece.column("text"))])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["shingle"])

    one_in = max(1, n_texts // ORDER_SAMPLE_TEXTS)
    chosen = classes.where(F.pmod(F.xxhash64("node"), F.lit(one_in)) == 0).select(F.col("node").alias("doc_id"))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")
    counts = texts.mapInArrow(shingles, "shingle long").groupBy("shingle").count()
    found = counts.where(F.col("count") >= FREQUENT_IN).toPandas()
    shingles = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["count"].to_numpy(np.int32)[order]


def _with_enough_shared(docs: DataFrame, classes: DataFrame, min_percent: int) -> DataFrame:
    """(node, n, shared) of texts whose shingles that other texts have, too, could reach the similarity.

    ``shared`` lists those shingles as (texts, shingle), rarest first: the global order.
    """
    n_texts, n_shingles = classes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_shingles(docs, classes, n_texts))
    ranges = max(1, -(-n_shingles // RANGE_SHINGLES))

    def cut(batches):
        for piece in pieces(batches, "text"):
            yield from _cut_in_ranges(shingle_sets(piece.column("text")), ranges, frequent.value[0])

    cuts = docs.select("text").mapInArrow(cut, "part long, keys binary, counts binary, shingles binary")
    # Frequent shingles are known to be shared: they skip the search of the ranges.
    dealt = cuts.repartition(F.when(F.col("part") < 0, F.xxhash64("keys")).otherwise(F.col("part"))).sortWithinPartitions("part")
    # Texts are dealt into as many groups as there are ranges. A range sends each group one row with all that it
    # found for its texts, so rows don't multiply with the ranges.
    found = dealt.mapInArrow(partial(_shared_in_ranges, frequent, ranges), "part long, keys binary, counts binary, shingles binary")
    grouped = found.repartition("part").sortWithinPartitions("part")
    gathered = grouped.mapInArrow(_by_text, "set_key long, shared array<struct<texts:int,shingle:long>>")
    enough = F.expr(f"100 * size(shared) >= {min_percent} * n")
    return stored(gathered.join(classes, "set_key").where(enough).select("node", "n", "shared"), "members")


def _cut_in_ranges(sets: list[np.ndarray], ranges: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The different sets of a batch as one row for each range of the order; part -1 has the frequent shingles."""
    by_key = {_set_key(s): s for s in sets if len(s)}
    if not by_key:
        return
    shingles = np.concatenate(list(by_key.values()))
    lengths = np.array([len(s) for s in by_key.values()])
    part = ((shingles >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        part[frequent[at] == shingles] = -1
    part = part.astype(np.int16 if ranges < 2**15 else np.int64)
    order = np.argsort(part, kind="stable")
    part, shingles, owner = part[order], shingles[order], np.repeat(np.arange(len(lengths)), lengths)[order]
    keys = np.array(list(by_key), np.int64)
    edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
    rows = []
    for start, end in zip(edges[:-1], edges[1:]):
        own = owner[start:end]
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        counts = np.diff(np.append(first, len(own))).astype(np.int32)
        rows.append((int(part[start]), keys[own[first]].tobytes(), counts.tobytes(), shingles[start:end].tobytes()))
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))]
    yield pa.RecordBatch.from_arrays(columns, ["part", "keys", "counts", "shingles"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[np.ndarray, ...]]]]:
    """Rows of three binary columns, sorted by part: each part with its rows as arrays of long, int and long.

    Rows of a negative part come one by one.
    """
    current, held = None, []
    for batch in batches:
        for i in range(batch.num_rows):
            part, *columns = (c[i].as_py() for c in batch.columns)
            if held and (part != current or part < 0):
                yield current, held
                held = []
            current = part
            held.append(tuple(np.frombuffer(c, t) for c, t in zip(columns, (np.int64, np.int32, np.int64))))
    if held:
        yield current, held


def _shared_in_ranges(frequent: Broadcast, groups: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by range: the shingles that several texts have, with the text and the number of texts, by group of texts."""

    def packed(owners, shingles, texts):
        part = ((owners.view(np.uint64) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, owners, shingles, texts = (x[order] for x in (part, owners, shingles, texts))
        edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else np.zeros(1, int)
        rows = [(int(part[i]), owners[i:j].tobytes(), texts[i:j].tobytes(), shingles[i:j].tobytes()) for i, j in zip(edges[:-1], edges[1:])]
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.binary(), pa.binary(), pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, ["part", "keys", "counts", "shingles"])

    for part, held in _groups(batches):
        owners = np.concatenate([np.repeat(keys, counts) for keys, counts, _ in held])
        shingles = np.concatenate([s for *_, s in held])
        order = np.lexsort((owners, shingles))
        owners, shingles = owners[order], shingles[order]
        new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
        once = new | np.concatenate([[True], owners[1:] != owners[:-1]])
        owners, shingles, new = owners[once], shingles[once], new[once]
        if part < 0:
            known, texts = frequent.value
            yield packed(owners, shingles, _FREQUENT + texts[np.searchsorted(known, shingles.view(np.uint64))])
            continue
        size = np.diff(np.append(np.flatnonzero(new), len(shingles))).astype(np.int32)
        texts = np.repeat(size, size)
        yield packed(*(x[texts > 1] for x in (owners, shingles, texts)))


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by group of texts: each text with its shared shingles in the global order, rarest first."""
    for _, held in _groups(batches):
        owners, texts, shingles = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((shingles, texts, owners))
        owners, texts, shingles = owners[order], texts[order], shingles[order]
        # Frequent shingles arrive from each batch with a copy of the text.
        once = np.concatenate([[True], (owners[1:] != owners[:-1]) | (shingles[1:] != shingles[:-1])])
        owners, texts, shingles = owners[once], texts[once], shingles[once]
        first = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]]))
        shared = pa.StructArray.from_arrays([pa.array(texts), pa.array(shingles)], ["texts", "shingle"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(owners)).astype(np.int32)), shared)
        yield pa.RecordBatch.from_arrays([pa.array(owners[first]), lists], ["set_key", "shared"])


def _links(members: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) between different texts, enough of them to connect every component.

    Two similar texts share one of their rarest shared shingles, the first ones in the order. From
    their first common shingle on, both must have enough shingles left in the order for the overlap
    of a link. Rows that fail this even with the smallest text of their shingle go before any pair
    is made. While many pairs are left, the texts of a shingle are only compared with one of them,
    its leader; then those still in different components are compared with each other. So a large
    group of near copies costs a few comparisons for each text rather than all pairs.
    """
    needed = F.ceil(F.col("n") * min_percent / 100)
    first = F.slice("shared", F.lit(1), (F.size("shared") - needed + 1).cast("int"))
    prefixes = members.select("node", "n", F.size("shared").alias("size"), F.posexplode(first).alias("place", "s"))
    prefixes = stored(prefixes.select("node", "n", "s.shingle", F.expr("size - place").alias("left")), "prefixes")
    smallest = prefixes.groupBy("shingle").agg(F.min("n").alias("smallest"))
    possible = F.expr(f"{100 + min_percent} * left >= {min_percent} * (n + smallest)")
    index = stored(prefixes.join(smallest, "shingle").where(possible).drop("smallest"), "index")
    index = stored(_one_shingle_for_equal_texts(index), "index")

    cut = f"transform(sequence(0, {2**FRAGMENT_BITS - 1}), f -> filter(shingle, x -> shiftrightunsigned(x, {64 - FRAGMENT_BITS}) = f))"
    fragments = members.select("node", "n", "shared.shingle").select("node", "n", F.posexplode(F.expr(cut)).alias("fragment", "part"))
    fragments = stored(fragments.where("size(part) > 0"), "fragments")

    def linked(x: DataFrame, y: DataFrame, pair: str) -> DataFrame:
        enough = f"{100 + min_percent} * least(x.left, y.left) >= {min_percent} * (x.n + y.n)"
        met = x.alias("x").join(y.alias("y"), F.expr(f"x.shingle = y.shingle AND x.component <> y.component AND {pair} AND {enough}"))
        met = met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        return _compare(met, fragments).where(f"{100 + min_percent} * overlap >= {min_percent} * (n_a + n_b)").select("a", "b")

    links, step, before = members.select(F.col("node").alias("a"), F.col("node").alias("b")).where("false"), 0, float("inf")
    while True:
        placed, mixed, pairs, rows = _place_in_components(index, connected_components(links))
        if pairs <= PAIRS_PER_ROW * rows or pairs > WORTH_A_ROUND * before:
            placed = stored(placed.join(mixed, "shingle", "left_semi"), "rest")
            return links.unionByName(linked(placed, placed, "x.node < y.node"))
        # The first leader is a text that has most of its shingles in common with others.
        by = F.xxhash64("node", F.lit(step)) if step else F.struct(-F.col("left") / F.col("n"), "node")
        leaders = placed.groupBy("shingle").agg(F.min_by(F.struct("node", "n", "left", "component"), by).alias("leader"))
        links = links.unionByName(stored(linked(leaders.select("shingle", "leader.*"), placed, "true"), "links"))
        step, before = step + 1, pairs


def _one_shingle_for_equal_texts(index: DataFrame) -> DataFrame:
    """(node, n, places) of the index, where ``places`` lists the (shingle, left) of a text that are needed.

    A shingle of one text brings no pair. Of shingles that exactly the same texts have, such as those of a
    shared passage, the first in the order brings all pairs of the others, with the most shingles left.
    """
    texts = [F.count("*").alias("texts"), F.bit_xor(F.xxhash64("node")).alias("key"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("key2")]
    several = index.groupBy("shingle").agg(*texts, F.sum("left").alias("left")).where("texts > 1")
    needed = several.groupBy("texts", "key", "key2").agg(F.max_by("shingle", "left").alias("shingle")).select("shingle")
    places = F.collect_list(F.struct("shingle", "left")).alias("places")
    return index.join(needed, "shingle", "left_semi").groupBy("node").agg(F.first("n").alias("n"), places)


def _place_in_components(index: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Rows of the index with the text's component, the shingles of several components, the pairs across
    components, and the rows of those shingles.

    Components are joined to texts, before a text becomes a row for each of its shingles.
    """
    placed = index.join(roots, "node", "left").select("node", "n", F.coalesce("component", "node").alias("component"), F.inline("places"))
    placed = stored(placed, "placed")
    sizes = placed.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
    mixed = sizes.agg(F.sum("n").alias("texts"), F.sum(F.col("n") * F.col("n")).alias("within"), F.count("*").alias("parts")).where("parts > 1")
    mixed = stored(mixed, "mixed")
    pairs, rows = mixed.agg(F.sum((F.col("texts") * F.col("texts") - F.col("within")) / 2), F.sum("texts")).first()
    return placed, mixed.select("shingle"), int(pairs or 0), int(rows or 0)


def _compare(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """(a, b, n_a, n_b, overlap): the overlap is counted for each pair and fragment of the order, then summed for the pair."""
    a = fragments.select(F.col("node").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("part").alias("part_a"))
    b = fragments.select(F.col("node").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("part").alias("part_b"))
    partial_overlap = F.size(F.array_intersect("part_a", "part_b")).alias("overlap")
    counted = pairs.join(a, "a").join(b, ["b", "fragment"]).select("a", "b", "n_a", "n_b", partial_overlap)
    return counted.groupBy("a", "b", "n_a", "n_b").agg(F.sum("overlap").alias("overlap"))


def _count_links(members: DataFrame, roots: DataFrame, min_percent: int) -> DataFrame:
    """(node, n_links) of the texts in components of several: with how many others each one links.

    Every text of a component is compared with every other. Each pair of blocks is a group of rows.
    """
    texts = members.select("node", F.size("shared").alias("size")).join(roots, "node", "left")
    texts = stored(texts.select("node", "size", F.coalesce("component", "node").alias("component")), "texts")
    shares = F.least(F.count("*") / SHARED_BLOCK_TEXTS, F.lit(float(SHARED_BLOCKS)))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES, shares)).cast("int")
    several = texts.groupBy("component").agg(F.count("*").alias("texts"), blocks.alias("blocks")).where("texts > 1")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own")
    placed = stored(texts.join(several, "component").select("node", "component", "blocks", own), "blocks")

    rows = members.join(placed, "node").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    rows = rows.select("component", *pair, "own", "node", "n", F.col("shared.shingle").alias("shingles"))
    dealt = rows.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    counted = dealt.mapInArrow(partial(_links_between_blocks, min_percent), "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("n_links"))


def _links_between_blocks(min_percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by pair of blocks: each text's links with texts of the other block, or of its own if both are the same."""

    def groups():
        held, last = [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, end in zip(edges[:-1], edges[1:]):
                if start == end:
                    continue
                key = tuple(keys[:, start])
                if held and key != last:
                    yield held
                    held = []
                held.append(batch.slice(start, end - start))
                last = key
        if held:
            yield held

    for held in groups():
        low, high, own, node, n = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(1, 6))
        sizes = np.concatenate([b.column(6).value_lengths().to_numpy() for b in held])
        kinds, column = np.unique(np.concatenate([b.column(6).flatten().to_numpy() for b in held]), return_inverse=True)
        order = np.argsort(column, kind="stable")
        row, column = np.repeat(np.arange(len(node)), sizes)[order], column[order]
        a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
        overlap = np.zeros((len(a), len(b)), np.float32)
        width = max(1, min(len(kinds), 4096))
        for first in range(0, len(kinds), width):
            here = slice(*np.searchsorted(column, (first, first + width)))
            has = np.zeros((len(node), width), np.float32)
            has[row[here], column[here] - first] = 1
            overlap += has[a] @ has[b].T
        linked = (100 + min_percent) * overlap.astype(np.int64) >= min_percent * (n[a][:, None] + n[b])
        links = np.zeros(len(node), np.int64)
        if low[0] == high[0]:
            np.fill_diagonal(linked, False)
            links[a] = linked.sum(axis=1)
        else:
            links[a], links[b] = linked.sum(axis=1), linked.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links)], ["node", "links"])


def similar_document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and how many texts each links with, over the whole documents table."""
    return similar_documents(read_documents(spark, tables_dir), with_links=True)
