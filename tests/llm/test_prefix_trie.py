"""The tree of shared first turns against one built turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from editpulse.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, ids int, words int, path string"


def expected(conversations):
    """``conversations``: conv_id to its (role, text) in order."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    out = []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(members[node]), len(node), above, len(members[node]), children[node], leaves[node], saved[node], digest))
    return sorted(out, key=str)


def found(spark, conversations, partitions="8"):
    rows = [(c, i, role or None, text or None, 1, 2, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return sorted((tuple(r) for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()), key=str)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def conversations(seed, n=200):
    chance = random.Random(seed)
    out = {}
    for i in range(n):
        length = chance.choice([0, 1, 2, 3, 3, 4, 6])
        out[i * 7 - 300] = [(chance.choice(["user", ""]), chance.choice(["hi there", "a b c", ""])) for _ in range(length)]
    for i in range(0, n, 3):
        out[10_000 + i] = [("user", "the same words"), ("assistant", "for many")]
    out[5] = [("user", f"turn {i % 3}") for i in range(300)]
    out[6] = out[5][:150] + [("user", "another way")] * 20
    return out


@pytest.mark.parametrize("seed, partitions, matrix", [(0, "1", 1 << 20), (1, "8", 1 << 20), (2, "40", 1 << 20), (3, "3", 64)])
def test_equals_a_tree_built_turn_by_turn(spark, monkeypatch, seed, partitions, matrix):
    wanted = conversations(seed)
    monkeypatch.setattr(prefix_trie, "MATRIX_TURNS", matrix)
    assert found(spark, wanted, partitions) == expected(wanted)


def test_small_matrices_give_the_same_levels(monkeypatch):
    import numpy as np

    chance = np.random.default_rng(1)
    lengths = chance.integers(0, 9, 80)
    ids = np.repeat(chance.integers(0, 2, int(lengths.sum()))[:, None], 2, axis=1)
    conv = chance.permutation(80)
    levels = []
    for size in (1 << 20, 100, 1):
        monkeypatch.setattr(prefix_trie, "MATRIX_TURNS", size)
        levels.append([(x.n_convs.tolist(), x.conv_id.tolist(), x.parent.tolist(), x.ending.tolist()) for x in prefix_trie._levels(conv, ids, ids[:, 0], lengths)])
    assert levels[0] == levels[1] == levels[2]


def test_order_of_turns_and_rows_without_conversation(spark):
    rows = [(1, None, "user", "first"), (1, 2, "user", "last"), (2, 7, "user", "last"), (2, -1, "user", "first"), (None, 1, "user", "nobody's")]
    turns = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)
    got = {(r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in prefix_trie.prefix_trie(turns).collect()}
    assert got == {(0, 1, 2, 2), (1, 1, 2, 2), (2, 1, 2, 1)}


def test_no_conversations_and_none_with_turns(spark):
    assert found(spark, {}) == []
    assert found(spark, {3: [], 11: []}) == expected({3: [], 11: []})
