"""Texts of Arrow batches as flat numpy arrays, so that words and hashes need no loop over words.

A batch of texts is one byte (or code point) array with the offset of each document in it. Runs of
characters, such as words and lines, are start and end positions that never cross a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20
WORDS_PER_SHINGLE = 5

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_RADIX = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)

# White space that separates words: space and the control characters from tab to carriage return.
IN_WORD = np.ones(256, bool)
IN_WORD[[32, *range(9, 14)]] = False

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def pieces(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of text each; one longer text is a slice of its own."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and the offsets of each; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, one after the other, and the offsets of each; null counts as empty."""
    data, offsets = text_bytes(column)
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    return codes, before[offsets]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of true values that lies within one document."""
    n = len(inside)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begin = offsets[:-1][offsets[:-1] < n]
    first[begin] = inside[begin]
    begin = begin[begin > 0]
    last[begin - 1] = inside[begin - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def per_document(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted positions ``starts`` lie in each document."""
    return np.diff(np.searchsorted(starts, offsets))


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each document's values, of which it has ``counts`` in a row; 0 where it has none."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "biu" else np.float64)
    np.cumsum(values, out=total[1:])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run: of its values (64-bit hashes of characters, say) in their order."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    powers = np.ones(int(lengths.max()), np.uint64)
    powers[1:] = _RADIX
    powers = np.cumprod(powers, dtype=np.uint64)
    at = place + np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[at] * powers[place], firsts) + lengths.astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each white-space separated word in UTF-8 bytes, and the words per document."""
    starts, ends = runs(IN_WORD[data], offsets)
    return starts, ends, per_document(starts, offsets)


def windows(hashes: np.ndarray, counts: np.ndarray, size: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of ``size`` words inside one document, and the position of its first word."""
    document = np.repeat(np.arange(len(counts)), counts)
    n = max(len(hashes) - size + 1, 0)
    at = np.flatnonzero(document[:n] == document[size - 1 :][:n])
    out = np.zeros(len(at), np.uint64)
    for i in range(size):
        out = out * _RADIX + hashes[at + i]
    return mix(out), at


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """For each text its distinct hashed shingles of five words, sorted, letters A-Z in lower case.

    A text of one to four words has one shingle, the whole sequence; one without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, counts = words(data, offsets)
    hashes = run_hashes(BYTE_HASH[LOWER_ASCII[data]], starts, ends)
    shingles, _ = windows(hashes, counts)
    per_text = np.maximum(counts - WORDS_PER_SHINGLE + 1, 0)
    after, last_word = np.cumsum(per_text), np.cumsum(counts)
    sets = []
    for i, n in enumerate(counts):
        if 0 < n < WORDS_PER_SHINGLE:
            whole = hashes[last_word[i] - n : last_word[i]]
            sets.append(run_hashes(whole, np.zeros(1, np.int64), np.array([n])))
        else:
            sets.append(np.unique(shingles[after[i] - per_text[i] : after[i]]))
    return sets


def gather(values: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``firsts`` and have ``lengths``, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(firsts - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)]
