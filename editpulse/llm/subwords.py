"""Encode texts as the pieces of a SentencePiece vocabulary, best segmentations first, and decode them.

A forward Viterbi pass over the lattice of pieces gives the best score of every prefix. A backward
A* search uses those scores as its heuristic; since they are exact, it completes segmentations in
order of score.

No piece reaches over a white-space boundary, so the lattice of a text falls apart into those of its
words. The forward pass runs over all different words of a batch at once. It also tells how much a
word loses by its second choice, and the search only has to visit the few words of each text that
lose least: no other word can differ from the best in the first few segmentations.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from editpulse.llm.arrays import gather, pieces, text_bytes
from editpulse.llm.tables import documents, read_documents

N_BEST = 3
MODEL_FILE = "piece_bpe_32k.model"
# Different words that a task remembers at a time.
KEPT_WORDS = 600_000
# Longer words go through the search one by one.
LONGEST_IN_ARRAYS = 32
# Ways that the search notes before it drops all but the best.
KEPT_WAYS = 10_000

_WORD = re.compile(r"\n| *[^ \n]+| +")
_SPACE = "▁"
_CHANGES = "array<struct<score:double,changes:array<struct<at:int,length:int,ids:array<int>>>>>"

_SLOTS = 1 << 21
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Score of what is no piece.
_NEVER = -1e15

# The segmentations of a word, best first: score and piece ids.
Segmentations = list[tuple[float, tuple[int, ...]]]


class Vocabulary(NamedTuple):
    """``pieces``: id and log probability of each piece; ``surfaces``: the bytes that each id stands for."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    byte_score: float
    longest: int
    surfaces: list[bytes]
    hashes: np.ndarray
    scores: np.ndarray
    slots: np.ndarray


def load_vocabulary(model_file: str) -> Vocabulary:
    """Pieces of a SentencePiece model file with byte fallback.

    Models of merge rules rank their pieces instead of giving them probabilities; Zipf's law turns
    the ranks into log probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    names = [model.id_to_piece(i).replace(_SPACE, " ") for i in ids]
    normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in normal}
    if all(s == round(s) for s in scores.values()):
        scores = {i: -float(np.log(2.7 - s)) - float(np.log(np.log(len(normal)))) for i, s in scores.items()}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    surfaces = [b""] * len(names)
    for i in normal:
        surfaces[i] = names[i].encode()
    for value, i in enumerate(byte_ids):
        surfaces[i] = bytes([value])
    if not all(model.is_byte(i) for i in byte_ids):
        raise ValueError("the model has no pieces for single bytes")
    if any(re.search(r"[^ ] |\n", names[i]) for i in normal):
        raise ValueError("the model has pieces that reach over a white-space boundary")
    longest = max(len(names[i]) for i in normal)
    hashes, log_probabilities = np.zeros(len(names), np.uint64), np.full(len(names), _NEVER)
    for i in normal:
        hashes[i], log_probabilities[i] = _extend(np.uint64(0), np.frombuffer(names[i].encode("utf-32-le"), np.uint32)), scores[i]
    return Vocabulary(
        {names[i]: (i, scores[i]) for i in normal},
        byte_ids,
        min(scores.values()) - 2,
        longest,
        surfaces,
        hashes,
        log_probabilities,
        _slots(hashes, normal),
    )


def _extend(start: np.uint64, codes: np.ndarray) -> np.uint64:
    """Hash of a string whose beginning has the hash ``start``, by its further code points."""
    value = np.array([start])
    for code in codes.astype(np.uint64):
        value = (value ^ (code + np.uint64(1))) * _FACTOR
        value ^= value >> np.uint64(29)
    return value[0]


def _slots(hashes: np.ndarray, normal: list[int]) -> np.ndarray:
    """Two tables from parts of a hash to the piece that has it; pieces that meet in the first are in the second."""
    slots = np.zeros((2, _SLOTS), np.int32)
    for i in normal:
        first, second = int(hashes[i]) % _SLOTS, (int(hashes[i]) >> 33) % _SLOTS
        if not slots[0, first]:
            slots[0, first] = i
        elif not slots[1, second]:
            slots[1, second] = i
        else:
            raise ValueError("the vocabulary is too large for its lookup tables")
    return slots


def segment(word: str, vocabulary: Vocabulary, n_best: int = N_BEST) -> Segmentations:
    """The ``n_best`` segmentations of a word with the highest total score, fewer if there are no more.

    Of equal scores, one whose last pieces are shorter comes first. Characters that are no piece become bytes.
    """
    known, n = vocabulary.pieces, len(word)
    best = [0.0] * (n + 1)
    # The last pieces of each beginning, by what they lose against the best; further ones are in no result.
    ways: list[list[tuple[float, int, tuple[int, ...]]]] = [[]]
    for end in range(1, n + 1):
        arriving = []
        for start in range(end - 1, max(-1, end - 1 - vocabulary.longest), -1):
            found = known.get(word[start:end])
            if found is not None:
                arriving.append((best[start] + found[1], start, (found[0],)))
            elif start == end - 1:
                raw = word[start:end].encode("utf-8", "surrogatepass")
                arriving.append((best[start] + vocabulary.byte_score * len(raw), start, tuple(vocabulary.byte_ids[b] for b in raw)))
        top = max(arriving)[0]
        best[end] = top
        ways.append(sorted(((top - score, -start, ids) for score, start, ids in arriving))[:n_best])
    out: Segmentations = []
    # Losses only add up, and the best way back loses nothing: from any place on, it completes the best
    # segmentation that is left. The ids so far are a chain of pairs, so that none is copied on the way.
    agenda, turn = [(0.0, 0, n, None)], 0
    while agenda and len(out) < n_best:
        (loss, _, at, ids), *agenda = heapq.nsmallest(n_best - len(out), agenda)
        while at:
            (_, start, own), *others = ways[at]
            for more, other, piece in others:
                turn += 1
                agenda.append((loss + more, turn, -other, (piece, ids)))
            if len(agenda) > KEPT_WAYS:
                agenda = heapq.nsmallest(n_best, agenda)
            at, ids = -start, (own, ids)
        pieces_found: list[int] = []
        while ids:
            own, ids = ids
            pieces_found += own
        out.append((best[n] - loss, tuple(pieces_found)))
    return out


def combine(words: list[Segmentations], n_best: int = N_BEST) -> list[tuple[float, dict[int, int]]]:
    """The best segmentations of a text from those of its words: loss against the best, and choice by word.

    ``words`` are the words with more than one segmentation. Only the ``n_best - 1`` words that lose
    least by their second choice can differ from the best in any of the results.
    """
    close = heapq.nsmallest(n_best - 1, range(len(words)), key=lambda i: words[i][0][0] - words[i][1][0])
    found, agenda, seen = [], [(0.0, ())], {()}
    while agenda and len(found) < n_best:
        loss, chosen = heapq.heappop(agenda)
        found.append((loss, dict(chosen)))
        for i in close:
            choice = dict(chosen)
            k = choice.get(i, 0) + 1
            if k < len(words[i]):
                choice[i] = k
                following = tuple(sorted(choice.items()))
                if following not in seen:
                    seen.add(following)
                    heapq.heappush(agenda, (loss + words[i][k - 1][0] - words[i][k][0], following))
    return found


def encode(docs: DataFrame, model_file: str, n_best: int = N_BEST) -> DataFrame:
    """doc_id, n_pieces, score, ids, alternatives and restored for each row.

    ids is the best segmentation and score its log probability. Each of up to ``n_best - 1``
    alternatives has its score and its changes: the ids that take the place of ``length`` ids of the
    best from ``at`` on. restored tells that decoding gives the text back. Null and empty texts have
    no pieces. As usual for such models, a space is put before the text, and decoding removes it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = KnownWords(shared.value, n_best)
        for piece in pieces(batches, "text"):
            if len(words.number) > KEPT_WORDS:
                words = KnownWords(shared.value, n_best)
            yield _encode(piece, words)

    schema = f"doc_id long, n_pieces long, score double, ids array<int>, alternatives {_CHANGES}, restored boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def best_segmentations(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the best segmentation of all words in a row, their number, score and loss by the second choice."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    firsts = np.cumsum(lengths) - lengths
    sizes, scores, losses = np.zeros(len(words), np.int64), np.zeros(len(words)), np.full(len(words), np.inf)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    single = [lengths > LONGEST_IN_ARRAYS]
    for low, high in ((0, 6), (6, 10), (10, 16), (16, LONGEST_IN_ARRAYS)):
        rows = np.flatnonzero((lengths > low) & (lengths <= high))
        for part in np.array_split(rows, len(rows) // 20_000 + 1):
            if not len(part):
                continue
            table = np.zeros((len(part), high), np.uint64)
            inside = np.arange(high) < lengths[part, None]
            table[inside] = gather(codes, firsts[part], lengths[part])
            known, n, ids, score, loss = _forward(table, lengths[part], vocabulary)
            sizes[part], scores[part], losses[part] = n, score, loss
            found.append((part[known], ids[np.repeat(known, n)]))
            single.append(np.isin(np.arange(len(words)), part[~known]) if not known.all() else np.zeros(len(words), bool))
    for i in np.flatnonzero(np.logical_or.reduce(single)):
        best, *others = segment(words[i], vocabulary, 2)
        sizes[i], scores[i], losses[i] = len(best[1]), best[0], best[0] - others[0][0] if others else np.inf
        found.append((np.array([i]), np.array(best[1], np.int32)))
    ends = np.cumsum(sizes)
    flat = np.zeros(int(ends[-1]) if len(ends) else 0, np.int32)
    for rows, ids in found:
        n = sizes[rows]
        flat[np.repeat(ends[rows] - np.cumsum(n), n) + np.arange(len(ids))] = ids
    return flat, sizes, scores, losses


def _forward(codes: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Viterbi over words in rows: whether pieces cover the word, number of pieces, ids, score and loss.

    Words with a character that is no piece are left to the search.
    """
    n, width = codes.shape
    longest = min(vocabulary.longest, width)
    piece = np.zeros((longest, width, n), np.int32)
    codes = np.ascontiguousarray(codes.T) + np.uint64(1)
    value = np.zeros((width, n), np.uint64)
    for size in range(longest):
        stop = width - size
        value = (value[:stop] ^ codes[size:]) * _FACTOR
        value ^= value >> np.uint64(29)
        first = vocabulary.slots[0][(value & np.uint64(_SLOTS - 1)).astype(np.int64)]
        missing = vocabulary.hashes[first] != value
        second = vocabulary.slots[1][((value[missing] >> np.uint64(33)) & np.uint64(_SLOTS - 1)).astype(np.int64)]
        first[missing] = np.where(vocabulary.hashes[second] == value[missing], second, 0)
        piece[size, :stop] = first
    value_of = vocabulary.scores[piece]
    best, loss = np.full((width + 1, n), _NEVER), np.full((width + 1, n), np.inf)
    taken = np.zeros((width + 1, n), np.int64)
    best[0] = 0
    rows = np.arange(n)
    for end in range(1, width + 1):
        sizes = np.arange(min(end, longest))
        total = best[end - 1 - sizes] + value_of[sizes, end - 1 - sizes]
        taken[end] = total.argmax(axis=0)
        best[end] = total[taken[end], rows]
        total[taken[end], rows] = 2 * _NEVER
        other = total.max(axis=0)
        loss[end] = np.where(other > _NEVER / 2, best[end] - other, np.inf)
    known = ((piece[0] > 0) | (np.arange(width)[:, None] >= lengths)).all(axis=0)
    ids, at, least = np.zeros((n, width), np.int32), np.where(known, lengths, 0), np.full(n, np.inf)
    count = np.zeros(n, np.int64)
    while (at > 0).any():
        on = np.flatnonzero(at)
        end = at[on]
        size = taken[end, on]
        least[on] = np.minimum(least[on], loss[end, on])
        count[on] += 1
        ids[on, width - count[on]] = piece[size, end - 1 - size, on]
        at[on] = end - 1 - size
    return known, count, ids[np.arange(width) >= width - count[:, None]], best[lengths, rows], least


class KnownWords:
    """Words met so far, by number, with their best segmentation and their loss by the second choice."""

    def __init__(self, vocabulary: Vocabulary, n_best: int):
        self.vocabulary, self.n_best = vocabulary, n_best
        self.number: dict[str, int] = {}
        self.found: dict[int, Segmentations] = {}
        self.names: list[str] = []
        self.ids, self.sizes, self.best, self.second = best_segmentations([], vocabulary)

    def numbers(self, text: str) -> list[int]:
        """The words of a text; :meth:`learn` has to follow before their segmentations are known."""
        number = self.number
        return [number.setdefault(w, len(number)) for w in _WORD.findall(" " + text)] if text else []

    def learn(self) -> None:
        """Segment the words that are new since the last call."""
        new = list(islice(self.number, len(self.names), None))
        self.names += new
        known = self.ids, self.sizes, self.best, self.second
        self.ids, self.sizes, self.best, self.second = map(np.concatenate, zip(known, best_segmentations(new, self.vocabulary)))
        self.firsts = np.cumsum(self.sizes) - self.sizes

    def choices(self, i: int) -> Segmentations:
        """The first segmentations of a word, by the search."""
        if i not in self.found:
            own = tuple(self.ids[self.firsts[i] : self.firsts[i] + self.sizes[i]].tolist())
            others = [s for s in segment(self.names[i], self.vocabulary, self.n_best) if s[1] != own]
            self.found[i] = [(float(self.best[i]), own), *others[: self.n_best - 1]]
        return self.found[i]


def _encode(batch: pa.RecordBatch, known: KnownWords) -> pa.RecordBatch:
    words = [known.numbers(t) for t in batch.column("text").to_pylist()]
    known.learn()
    flat, firsts, sizes, best, second = known.ids, known.firsts, known.sizes, known.best, known.second
    vocabulary, n_best = known.vocabulary, known.n_best
    ids, scores, alternatives = [], [], []
    for text in words:
        at = np.array(text, np.int64)
        ids.append(gather(flat, firsts[at], sizes[at]) if len(at) else np.zeros(0, np.int32))
        scores.append(float(best[at].sum()) if len(at) else 0.0)
        losses = second[at] if len(at) else np.zeros(0)
        close = np.argsort(losses, kind="stable")[: n_best - 1] if len(at) < 50 else _smallest(losses, n_best - 1)
        close = np.sort(close[np.isfinite(losses[close])])
        before = np.concatenate([[0], np.cumsum(sizes[at])]) if len(at) else np.zeros(1, int)
        choices = [known.choices(text[i]) for i in close]
        alternatives.append(
            [
                {
                    "score": scores[-1] - loss,
                    "changes": [
                        {"at": int(before[close[i]]), "length": len(choices[i][0][1]), "ids": choices[i][k][1]} for i, k in sorted(choice.items())
                    ],
                }
                for loss, choice in combine(choices, n_best)[1:]
            ]
        )
    lengths = np.array([len(x) for x in ids], np.int64)
    everything = np.concatenate([np.zeros(0, np.int32), *ids])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(everything))
    data, offsets = decode(everything, lengths, vocabulary)
    wanted, ends = text_bytes(batch.column("text"))
    same_length = np.diff(ends) == np.diff(offsets)
    restored = [bool(ok) and np.array_equal(data[a:b], wanted[c:d]) for ok, a, b, c, d in zip(same_length, offsets, offsets[1:], ends, ends[1:])]
    change = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
    kind = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))
    columns = [batch.column("doc_id"), pa.array(lengths), pa.array(scores, pa.float64()), lists, pa.array(alternatives, kind), pa.array(restored, pa.bool_())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pieces", "score", "ids", "alternatives", "restored"])


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` smallest values, the first ones of equal values."""
    limit = np.partition(values, n - 1)[n - 1]
    below = np.flatnonzero(values < limit)
    return np.concatenate([below, np.flatnonzero(values == limit)[: n - len(below)]])


def decode(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes, and the offsets of each text in them, of texts that have ``counts`` of the ids in a row."""
    lengths = np.array([len(s) for s in vocabulary.surfaces])
    surfaces = np.frombuffer(b"".join(vocabulary.surfaces), np.uint8)
    data = gather(surfaces, (np.cumsum(lengths) - lengths)[ids], lengths[ids])
    before = np.concatenate([[0], np.cumsum(lengths[ids])])
    offsets = before[np.concatenate([[0], np.cumsum(counts)])]
    # Every text with pieces begins with the space that encoding put there.
    kept = np.ones(len(data), bool)
    kept[offsets[:-1][counts > 0]] = False
    return data[kept], offsets - np.concatenate([[0], np.cumsum(counts > 0)])


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Best segmentations of every document; the model file defaults to the one in ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode(documents(read_documents(spark, tables_dir)), model_file)
