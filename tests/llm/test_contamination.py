"""Benchmark passages found through the index against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from editpulse.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, term int, row int, phrase int, pos int"
ITEMS = "item_id long, text string, words int"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def windows_of(text):
    words = words_of(text)
    return {tuple(words[i : i + 10]) for i in range(max(1, len(words) - 9))} if words else set()


def expected(docs, items):
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            for window in windows_of(item):
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        found.add(str(item_id if item_id is not None else ""))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(out)


def found(spark, docs, items):
    rows = spark.createDataFrame([(*d, 1, 2, 3, 4) for d in docs], DOCS), spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    return contamination.benchmark_contamination(*rows).collect()


def prose(chance, n):
    return "".join(chance.choice(["the", "The", "a", "fox", "Été", "dog", "x1"]) + chance.choice([" ", ", ", "\n", "  ", "-"]) for _ in range(n))


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_plain_search(spark, seed):
    chance = random.Random(seed)
    items = [(i, prose(chance, n)) for i, n in enumerate([40, 12, 10, 9, 3, 2, 1, 0, 25])] + [(100, None), (None, "one of a kind"), (2, "a second text of the same item")]
    docs = []
    for i in range(60):
        parts = [prose(chance, chance.randrange(30))]
        for _ in range(chance.randrange(3)):
            words = re.findall(r"\S+", chance.choice(items)[1] or "")
            start = chance.randrange(len(words) + 1)
            parts += [" ".join(words[start : start + chance.randrange(30)]).upper(), prose(chance, chance.randrange(8))]
        docs.append((i, " ".join(parts)))
    docs += [(100, None), (101, ""), (102, " ,. "), (103, "fox"), (0, "one OF a kind"), docs[5], (104, prose(chance, 5000))]
    assert sorted(tuple(r)[:6] for r in found(spark, docs, items)) == expected(docs, items)


def test_near_matches(spark):
    item = "north south east west up down left right front back"
    docs = [(1, item), (2, item.replace("up down", "down up")), (3, item.replace("up", "up and then again")), (4, "north south")]
    got = {r.doc_id: (r.contaminated, r.n_near_items) for r in found(spark, docs, [(7, item)])}
    assert got == {1: (True, 1), 2: (False, 1), 3: (False, 0), 4: (False, 0)}


def test_empty_tables(spark):
    assert found(spark, [], [(1, "some words")]) == []
    assert [tuple(r)[:4] for r in found(spark, [(1, "some words")], [])] == [(1, 2, 0, 0)]
