"""The tree of first turns that conversations share, with what could be saved by storing each turn once.

Conversations become sequences of turn ids. Sorted by these ids, all conversations that begin alike
stand next to each other, so Spark deals them out in ranges and each task builds the nodes of its range
with numpy: a padded matrix of turn ids, sorted row by row, has a new node wherever a row differs from the
one above in this column or an earlier one. Only nodes on the way to a range's first and last
conversation can go on in the next range. These few are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tables import stored

# A padded matrix has at most about so many turn ids; deeper turns come in a matrix of their own.
MATRIX_TURNS = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"
# Comes before every turn id, so a conversation stands before those that go on after its end.
_PAD = np.int64(-1)
_NOBODY = hashlib.sha256(b"").hexdigest()

_NODE = (
    "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, words long, path binary, parent_path binary, part long, ends string"
)
_FIELDS = [part.strip().split(" ") for part in _NODE.split(",")]
_ARROW = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]) for name, kind in _FIELDS])
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, ids, words): two 63-bit ids for each turn in order, and the words of each turn.

    Only ids and counts of a conversation come together in one row, not its texts. ``conversations``
    (conv_id) adds those without turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    ids = [F.shiftrightunsigned(F.xxhash64(F.lit(seed), role, text), 1).alias(f"id{seed}") for seed in (0, 1)]
    turn = F.struct("turn", role.alias("role"), *ids, F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("words"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    if conversations is not None:
        rows = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(rows, "conv_id", "left")
    ids = F.flatten(F.transform("turns", lambda t: F.array(t["id0"], t["id1"])))
    words = F.transform("turns", lambda t: t["words"].cast("long"))
    none = F.array().cast("array<long>")
    return rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(ids, none).alias("ids"), F.coalesce(words, none).alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different sequence of first turns in ``turns`` (conv_id, turn, role, text).

    Its members are the conversations that begin with it; the root, of depth 0, has all of them. conv_id is
    the smallest member and parent_conv_id that of the sequence without its last turn. n_convs counts
    members, n_children the nodes one turn longer, n_leaves the nodes below (or the node itself) that no
    conversation goes on from. saved_tokens is how many words the node and those below it would save if each
    turn were stored once rather than for every member. ends_sha256 is the SHA-256 of the conv_ids, in
    order and with commas, of members that end here.

    Turns go by ``turn``, null first, those of equal ``turn`` by role and then by a hash of their text. Null
    roles and texts count as empty. Turns without a conv_id belong to no conversation. ``conversations``
    (conv_id) adds conversations that have no turns. Without conversations there is no node.
    """
    sequences = stored(turn_sequences(turns, conversations), "sequences")
    dealt = sequences.repartitionByRange("ids", "conv_id")
    nodes = stored(dealt.mapInArrow(_range_nodes, _NODE), "nodes")
    ends = nodes.where("ends IS NOT NULL").select("path", "part", "ends").repartition("path").sortWithinPartitions("path", "part")
    ends = ends.mapInArrow(_digests, "path binary, digest string")

    shared = [F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]]
    same = [F.first(c).alias(c) for c in ("depth", "words", "parent_path")]
    edges = nodes.where("path IS NOT NULL").groupBy("path").agg(*shared, *same)
    # As many rows as lie on the way to the ends of all ranges.
    summed = "path binary, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    edges = stored(edges.groupBy().applyInPandas(_sum_up_edges, summed), "edges")

    parents = edges.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    inner = nodes.where("path IS NULL").join(parents, "parent_path", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    outer = edges.join(ends, "path", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(_NOBODY)))
    return inner.select(*_RESULT).unionByName(outer.select(*_RESULT))


class _Level:
    """The nodes of one depth in a range, in the order of their turn ids."""

    def __init__(self, members: np.ndarray, first: np.ndarray, parent: np.ndarray, words: np.ndarray, ids: np.ndarray, ending: np.ndarray):
        self.n_convs = np.diff(np.append(first, len(members)))
        self.conv_id = np.minimum.reduceat(members, first)
        self.parent, self.words, self.ids = parent, words, ids
        # Members that end at a node come before its others, by conv_id.
        self.ending = members[ending]
        self.n_ending = np.add.reduceat(ending.astype(np.int64), first)


def _levels(conv: np.ndarray, ids: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> Iterator[_Level]:
    """All levels from the root down. ``ids`` (two for each turn) and ``words`` have one conversation after the other."""
    offsets = np.cumsum(lengths) - lengths
    rows = np.argsort(conv, kind="stable")
    none = np.zeros(1, np.int64)
    ends = lengths[rows] == 0
    rows = np.concatenate([rows[ends], rows[~ends]])
    yield _Level(conv[rows], none, none, none, np.zeros((1, 2), np.int64), lengths[rows] == 0)
    node, base = np.zeros(len(rows), np.int64), 0
    while True:
        deeper = lengths[rows] > base
        rows, node = rows[deeper], node[deeper]
        if not len(rows):
            return
        left = lengths[rows] - base
        width = int(min(max(1, MATRIX_TURNS // len(rows)), left.max()))
        inside = np.arange(width) < left[:, None]
        at = np.where(inside, (offsets[rows] + base)[:, None] + np.arange(width), 0)
        padded = np.where(inside[:, :, None], ids[at], _PAD).reshape(len(rows), 2 * width)
        order = np.lexsort((conv[rows], *padded.T[::-1], node))
        rows, node, inside, at, padded = rows[order], node[order], inside[order], at[order], padded[order]
        changed = np.ones((len(rows), 2 * width + 1), bool)
        changed[1:, 0] = node[1:] != node[:-1]
        changed[1:, 1:] = padded[1:] != padded[:-1]
        starts = np.logical_or.accumulate(changed, axis=1)[:, 2::2]
        for k in range(width):
            here = np.flatnonzero(inside[:, k])
            new = starts[here, k]
            first = np.flatnonzero(new)
            place = at[here[first], k]
            yield _Level(conv[rows[here]], first, node[here[first]], words[place], ids[place], lengths[rows[here]] == base + k + 1)
            node[here] = np.cumsum(new) - 1
        base += width


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range. Those that other ranges may have, too, get a ``path`` and are only counted in part."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    conv = table["conv_id"].to_numpy()
    words = table["words"].combine_chunks()
    lengths = words.value_lengths().to_numpy().astype(np.int64)
    ids = table["ids"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    levels = list(_levels(conv, ids, words.flatten().to_numpy(), lengths))
    paths = _edge_paths(levels)
    part = TaskContext.get().partitionId()

    below = None
    for depth in range(len(levels) - 1, -1, -1):
        level, edges = levels[depth], paths[depth]
        n = len(level.n_convs)
        children, leaves, saved = np.zeros((3, n), np.int64)
        if below is not None:
            # Children stand in the order of their parents. Those at an edge are added up later.
            parents, values = below
            first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
            children[parents[first]], leaves[parents[first]], saved[parents[first]] = np.add.reduceat(values, first, axis=1)
        at_edge = np.zeros(n, bool)
        at_edge[list(edges)] = True
        leaves[~at_edge & (level.n_ending == level.n_convs)] = 1
        saved += np.where(at_edge, 0, (level.n_convs - 1) * level.words)
        below = level.parent, np.where(at_edge, 0, np.stack([np.ones(n, np.int64), leaves, saved]))
        yield from _as_rows(level, depth, levels[depth - 1].conv_id if depth else None, (children, leaves, saved), edges, paths[depth - 1] if depth else {}, part)


def _edge_paths(levels: list[_Level]) -> list[dict[int, bytes]]:
    """For each level, the nodes on the way to the first and the last conversation of the range, with a digest of their turns."""
    paths = [{0: b""}]
    first, last = True, True
    for above, level in zip(levels, levels[1:]):
        known, here = paths[-1], {}
        # The first conversation goes on unless one ends at its node: that one would stand before it.
        first = first and not above.n_ending[0]
        last = last and level.parent[-1] == len(above.n_convs) - 1
        for goes_on, node in ((first, 0), (last, len(level.n_convs) - 1)):
            if goes_on:
                here[node] = hashlib.sha256(known[int(level.parent[node])] + level.ids[node].tobytes()).digest()
        paths.append(here)
    return paths


def _as_rows(level: _Level, depth: int, above: np.ndarray | None, sums: tuple, edges: dict, edges_above: dict, part: int) -> Iterator[pa.RecordBatch]:
    n = len(level.n_convs)
    digests, ends = [_NOBODY] * n, [None] * n
    last = np.cumsum(level.n_ending)
    for node in np.flatnonzero(level.n_ending):
        text = ",".join(map(str, level.ending[last[node] - level.n_ending[node] : last[node]].tolist()))
        if int(node) in edges:
            ends[node] = text
        else:
            digests[node] = hashlib.sha256(text.encode()).hexdigest()
    parents = np.full(n, None) if above is None else above[level.parent]
    columns = [
        np.full(n, depth), level.conv_id, parents, level.n_convs, *sums, digests, level.words,
        [edges.get(i) for i in range(n)], [edges_above.get(p) for p in level.parent.tolist()] if depth else [None] * n, np.full(n, part), ends,
    ]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the conv_ids of each path, whose parts come one after the other."""
    path, digest = None, None
    for batch in batches:
        done = []
        for new, ends in zip(batch.column("path").to_pylist(), batch.column("ends")):
            if new == path:
                digest.update(b",")
            else:
                if digest is not None:
                    done.append((path, digest.hexdigest()))
                path, digest = new, hashlib.sha256()
            digest.update(ends.as_py().encode())
        if done:
            yield _digest_rows(done)
    if digest is not None:
        yield _digest_rows([(path, digest.hexdigest())])


def _digest_rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.binary(), pa.string()))], ["path", "digest"])


def _sum_up_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Adds to each node between ranges what lies below it in the other such nodes, the deepest first."""
    edges = edges.sort_values("depth", ascending=False, kind="stable").reset_index(drop=True)
    place = {path: i for i, path in enumerate(edges["path"])}
    parent = [place.get(path, -1) for path in edges["parent_path"]]
    children, leaves, saved = (edges[c].tolist() for c in ("n_children", "n_leaves", "saved_tokens"))
    for i, (up, n_convs, words) in enumerate(zip(parent, edges["n_convs"], edges["words"])):
        leaves[i] += children[i] == 0
        saved[i] += (n_convs - 1) * words
        if up >= 0:
            children[up] += 1
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    conv = edges["conv_id"].tolist()
    above = pd.array([conv[up] if up >= 0 else None for up in parent], "Int64")
    return edges.drop(columns=["words", "parent_path"]).assign(n_children=children, n_leaves=leaves, saved_tokens=saved, parent_conv_id=above)
