"""Find personal data: patterns for the plain cases and a tagger for the ones written differently.

The tagger is a linear-chain conditional random field over the shapes of words, trained on a small
labelled table. No kind of personal data here is written without a sign: a digit of any script, an @, or
an "at" or "dot" written out. The tagger reads every word near a sign, so a text falls apart into short
chains; all chains of a batch are decoded together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from editpulse.llm.arrays import pieces, runs, text_codes
from editpulse.llm.personal_data_examples import EXAMPLES
from editpulse.llm.tables import documents, read_documents

KINDS = ("email", "ip", "card", "phone")
STEPS = 400
# The tagger reads so many words before and after each sign.
REACH = 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_MARK = re.compile(r"</?(?:email|ip|card|phone)>")
_TRIM = ".,;:!?\"'"
_SIGN = re.compile(r"[\d@]|^(?:dot|\[at\]|\(at\)|\[dot\]|\(dot\))$", re.IGNORECASE)

_N_FEATURES = 8

Span = tuple[int, int, int]  # start, number of the kind, end


def pattern_spans(text: str) -> list[Span]:
    """Spans that match the pattern of a kind, leftmost first and not overlapping within the kind."""
    spans = []
    free = 0
    for match in _DOMAIN.finditer(text):
        before = text[free : match.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            spans.append((match.start() - local, 0, match.end()))
            free = match.end()
        else:
            free = match.start() + 1
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", match[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


class Tagger(NamedTuple):
    """Weights of features and of neighbouring labels; label 0 is no personal data, then come the kinds."""

    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray


def _shape(word: str) -> str:
    """Digits as 9 and letters as a, runs longer than four cut to four, other characters as they are."""
    text = re.sub(r"[^\W\d_]+", lambda m: "a" * min(len(m[0]), 2), re.sub(r"\d", "9", word.strip(_TRIM)))
    return re.sub(r"9{5,}", "99999", text)[:24]


def _features(words: list[str]) -> list[list[str]]:
    """Features of each word of a chain; "-" stands for the words around the chain."""
    shapes = ["-", *map(_shape, words), "-"]
    out = []
    for i, word in enumerate(words, 1):
        digits = sum(c.isdigit() for c in word)
        marks = "".join(c for c in "@+(.-:/_" if c in word)
        plain = word.strip(_TRIM).lower()
        own = [f"word {plain}"] if len(plain) < 9 and not digits else []
        own += [f"shape {shapes[i]}", f"digits {min(digits, 20)}", f"marks {marks}", f"marks {marks} digits {min(digits // 4, 5)}"]
        out.append([*own, f"before {shapes[i - 1]}", f"after {shapes[i + 1]}", "any"])
    # Rows of one length for arrays.
    return [row if len(row) == _N_FEATURES else ["", *row] for row in out]


def _near(signs: np.ndarray) -> np.ndarray:
    """True for each word with a sign within ``REACH`` words."""
    before = np.concatenate([np.zeros(REACH + 1, int), np.cumsum(signs), np.full(REACH, signs.sum())])
    return before[2 * REACH + 1 :] > before[: -2 * REACH - 1]


def _labelled_chains(examples: Iterable[str]) -> Iterator[tuple[list[str], list[int]]]:
    for line in examples:
        words, labels, kind = [], [], 0
        for word in line.split():
            opened = re.search(r"<(\w+)>", word)
            kind = KINDS.index(opened[1]) + 1 if opened else kind
            words.append(_MARK.sub("", word))
            labels.append(kind)
            if "</" in word:
                kind = 0
        near = np.concatenate([[False], _near(np.array([bool(_SIGN.search(w)) for w in words])), [False]])
        edges = np.flatnonzero(near[1:] != near[:-1])
        for start, end in zip(edges[::2], edges[1::2]):
            yield words[start:end], labels[start:end]


def train(examples: Iterable[str], steps: int = STEPS) -> Tagger:
    """Fit the tagger to lines with marked stretches, such as ``call <phone>555-0100</phone> now``."""
    chains = list(_labelled_chains(examples))
    features: dict[str, int] = {}
    ids = [[[features.setdefault(f, len(features)) for f in word] for word in _features(words)] for words, _ in chains]
    n = len(KINDS) + 1
    weights, moves = np.zeros((len(features), n)), np.zeros((n, n))
    squares = [np.full(x.shape, 1e-2) for x in (weights, moves)]
    for _ in range(steps):
        to_weights, to_moves = -0.02 * weights, -0.02 * moves
        for own, (_, labels) in zip(ids, chains):
            rows = np.array(own)
            single, pairs = _marginals(weights[rows].sum(axis=1), moves)
            single[np.arange(len(labels)), labels] -= 1
            np.add.at(to_weights, rows, -single[:, None, :])
            # The words around a chain have label 0.
            path = [0, *labels, 0]
            np.add.at(to_moves, (path[:-1], path[1:]), 1)
            to_moves -= pairs
        for x, gradient, square in zip((weights, moves), (to_weights, to_moves), squares):
            square += gradient**2
            x += 0.3 * gradient / np.sqrt(square)
    return Tagger(features, weights, moves)


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and expected number of each move, by forward and backward sums."""
    n, k = scores.shape
    forward, backward = np.zeros((n, k)), np.zeros((n, k))
    forward[0] = moves[0] + scores[0]
    for i in range(1, n):
        forward[i] = np.logaddexp.reduce(forward[i - 1][:, None] + moves, axis=0) + scores[i]
    backward[-1] = moves[:, 0]
    for i in range(n - 2, -1, -1):
        backward[i] = np.logaddexp.reduce(moves + scores[i + 1] + backward[i + 1], axis=1)
    total = np.logaddexp.reduce(forward[-1] + moves[:, 0])
    single = np.exp(forward + backward - total)
    pairs = np.exp(forward[:-1, :, None] + moves + (scores[1:] + backward[1:])[:, None, :] - total).sum(axis=0)
    pairs[0] += single[0]
    pairs[:, 0] += single[-1]
    return single, pairs


def tag(chains: list[list[str]], tagger: Tagger) -> list[np.ndarray]:
    """The best labels of each chain, by Viterbi over all chains at once."""
    if not chains:
        return []
    order = np.argsort([-len(c) for c in chains], kind="stable")
    lengths = np.array([len(chains[i]) for i in order])
    blank = len(tagger.features)
    weights = np.vstack([tagger.weights, np.zeros(len(KINDS) + 1)])
    rows = np.array([[tagger.features.get(f, blank) for f in word] for i in order for word in _features(chains[i])])
    scores, firsts = weights[rows].sum(axis=1), np.cumsum(lengths) - lengths
    value = tagger.moves[0] + scores[firsts]
    came_from = np.zeros(scores.shape, np.int64)
    for step in range(1, int(lengths[0])):
        on = int(np.searchsorted(-lengths, -step))
        ways = value[:on, :, None] + tagger.moves
        came_from[firsts[:on] + step] = ways.argmax(axis=1)
        value[:on] = ways.max(axis=1) + scores[firsts[:on] + step]
    labels = np.zeros(len(scores), np.int64)
    at = (value + tagger.moves[:, 0]).argmax(axis=1)
    for step in range(int(lengths[0]) - 1, -1, -1):
        on = int(np.searchsorted(-lengths, -step))
        labels[firsts[:on] + step] = at[:on]
        at[:on] = came_from[firsts[:on] + step, at[:on]]
    out: list[np.ndarray] = [labels] * len(chains)
    for i, first, length in zip(order, firsts, lengths):
        out[i] = labels[first : first + length]
    return out


@cache
def _digits() -> np.ndarray:
    """For each code point up to 0xFFFF whether it is a digit of any script."""
    return np.array([chr(code).isdecimal() for code in range(0x10000)])


def _written_out(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words are "dot", or "at" or "dot" in brackets."""
    found = np.zeros(len(starts), bool)
    for text in ("dot", "(at)", "[at]", "(dot)", "[dot]"):
        at = np.flatnonzero(ends - starts == len(text))
        for i, character in enumerate(text):
            own = codes[starts[at] + i]
            at = at[(own == ord(character)) | (own == ord(character.upper()))]
        found[at] = True
    return found


def _chains(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Words near a sign: text, start and end in it, whether each has a sign, and whether it goes on a chain."""
    codes, offsets = text_codes(column)
    starts, ends = runs(~((codes == 32) | ((codes >= 9) & (codes <= 13))), offsets)
    special = np.concatenate([[0], np.cumsum(_digits()[np.minimum(codes, 0xFFFF)] | (codes == 64))])
    signs = (special[ends] > special[starts]) | _written_out(codes, starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    with_sign = np.flatnonzero(signs)
    near = (with_sign[:, None] + np.arange(-REACH, REACH + 1)).ravel()
    own = np.repeat(text[with_sign], 2 * REACH + 1)
    inside = (near >= 0) & (near < len(starts))
    near, own = near[inside], own[inside]
    chosen = np.unique(near[text[near] == own])
    text = text[chosen]
    follows = np.zeros(len(chosen), bool)
    follows[1:] = (chosen[1:] == chosen[:-1] + 1) & (text[1:] == text[:-1])
    return text, starts[chosen] - offsets[text], ends[chosen] - offsets[text], signs[chosen], follows


def find_spans(column: pa.Array, tagger: Tagger) -> tuple[list[list[Span]], list[list[Span]]]:
    """For each text the spans of the patterns, and further spans that only the tagger finds."""
    texts = column.to_pylist()
    base: list[list[Span]] = [[] for _ in texts]
    added: list[list[Span]] = [[] for _ in texts]
    owners, starts, ends, signs, follows = _chains(column)
    for i in np.unique(owners):
        base[i] = pattern_spans(texts[i])
    first = np.flatnonzero(~follows)
    last = np.append(first[1:], len(follows))
    words = [texts[i][a:b] for i, a, b in zip(owners, starts, ends)]
    for begin, labels in zip(first, tag([words[a:b] for a, b in zip(first, last)], tagger)):
        if not labels.any():
            continue
        i, taken = owners[begin], 0
        while taken < len(labels):
            end = taken + 1
            while end < len(labels) and labels[end] == labels[taken] and labels[taken]:
                end += 1
            if labels[taken] and signs[begin + taken : begin + end].any():
                text = texts[i][starts[begin + taken] : ends[begin + end - 1]]
                left = starts[begin + taken] + len(text) - len(text.lstrip(_TRIM))
                right = left + len(text.strip(_TRIM))
                if not any(a < right and left < b for a, _, b in base[i]):
                    added[i].append((int(left), int(labels[taken]) - 1, int(right)))
            taken = end
    return base, added


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """doc_id, number of pattern matches of each kind, base_sha256, spans and n_added for each row.

    spans lists kind:start:end in code points, by start; base_sha256 is the hash of the same list
    without the n_added spans of the tagger, which never overlap the others. Null counts as empty. Rows that
    repeat a doc_id or text are rows of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            base, added = find_spans(piece.column("text"), tagger)
            counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in range(len(KINDS))]
            hashes = pa.array([hashlib.sha256(_joined(s).encode()).hexdigest() for s in base], pa.string())
            spans = pa.array([_joined(a + b) for a, b in zip(base, added)], pa.string())
            columns = [piece.column("doc_id"), *counts, hashes, spans, pa.array([len(s) for s in added], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    numbers = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {numbers}, base_sha256 string, spans string, n_added long")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    tagger = train(EXAMPLES.strip().splitlines())
    return find_personal_data(documents(read_documents(spark, tables_dir)), tagger)
