"""Hashed word shingles of many texts at once, computed on whole byte buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are hashed in slices of about this many bytes, which bounds the working arrays.
SLICE_BYTES = 250_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                 + np.uint64(seed)) | np.uint64(1)


_WORD_WEIGHTS = random_words(SHINGLE_WORDS, 11)


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, bytes, offsets); a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, side="right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def hashed_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words, A-Z lower-cased, and each text's first word.

    A word's hash is a sum of its bytes times random weights of their
    positions, so equal words have equal hashes wherever they stand.
    """
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = ends[:-1][(ends[:-1] < ends[1:])]
    begins[borders] = inside[borders]
    at = np.flatnonzero(begins)
    per_text = np.searchsorted(at, ends)
    if not len(at):
        return np.zeros(0, np.uint64), per_text
    letters = _LOWER[data[inside]].astype(np.uint64) + np.uint64(1)
    starts = np.flatnonzero(begins[inside])
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    letters *= random_words(int(lengths.max()), 7)[place]
    return mixed(np.add.reduceat(letters, starts)), per_text


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word shingles.

    A text of one to four words has one shingle, its whole word sequence; a
    text without words has none.
    """
    k = SHINGLE_WORDS
    for _, data, ends in slices(texts):
        words, first = hashed_words(data, ends)
        rows = np.zeros(max(0, len(words) - k + 1), np.uint64)
        for i in range(k):
            rows += words[i:len(words) - k + 1 + i] * _WORD_WEIGHTS[i] if len(rows) else rows
        rows = mixed(rows)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= k:
                yield np.unique(rows[a:b - k + 1])
            elif b > a:
                short = (words[a:b] * _WORD_WEIGHTS[:b - a]).sum(dtype=np.uint64)
                yield mixed(np.array([short + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
