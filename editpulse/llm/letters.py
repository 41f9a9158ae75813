"""Letters and words of texts as arrays: lower-cased letters, words without punctuation, scripts."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from editpulse.llm.arrays import mix, per_document, run_hashes, runs, text_codes

# First code points of the ranges that tell scripts apart; each range goes on to the next one.
SCRIPT_STARTS = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Latin",
    0x3040: "Kana",
    0x3100: "Han",
    0xAC00: "Hangul",
    0xD7B0: "Han",
    0xFB00: "Latin",
    0xFB1D: "Hebrew",
    0xFB50: "Arabic",
    0xFF00: "Latin",
}
SCRIPTS = list(dict.fromkeys(SCRIPT_STARTS.values()))


class Words(NamedTuple):
    """Runs of letters. ``letters`` has a lower-cased letter, or 0 for anything else, for each code point."""

    letters: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


@cache
def _lower_letters() -> np.ndarray:
    """For each code point up to 0xFFFF its lower-case letter, 0 if it isn't a letter."""
    table = np.zeros(0x10000, np.uint32)
    for code in range(0x10000):
        character = chr(code)
        if character.isalpha():
            lower = character.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@cache
def script_table() -> np.ndarray:
    """For each code point up to 0xFFFF the number of its script in ``SCRIPTS``."""
    starts = np.array(list(SCRIPT_STARTS))
    numbers = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()], np.uint8)
    return numbers[np.searchsorted(starts, np.arange(0x10000), "right") - 1]


def letter_words(column: pa.Array) -> Words:
    """The words of all texts of a column."""
    codes, offsets = text_codes(column)
    letters = _lower_letters()[np.minimum(codes, 0xFFFF)]
    high = np.flatnonzero(codes > 0xFFFF)
    if len(high):
        found, at = np.unique(codes[high], return_inverse=True)
        letters[high] = np.array([c if chr(c).isalpha() else 0 for c in found], np.uint32)[at]
    starts, ends = runs(letters > 0, offsets)
    return Words(letters, offsets, starts, ends, per_document(starts, offsets))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return run_hashes(mix(words.letters), words.starts, words.ends)
