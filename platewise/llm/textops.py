"""Hashing the words and substrings of many texts at once, on their UTF-8 bytes.

A polynomial prefix sum over a block of text gives the hash of any substring
in constant time; all work is done on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes handled at once; a longer text is a block of its own.
BLOCK = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows; null texts are empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(max(n, BLOCK + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


class Substrings:
    """Hashes of substrings of one block."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self.sums[end] - self.sums[start]) * self.down[start])

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` bytes, by start."""
        n = max(0, len(self.sums) - size)
        return mix64((self.sums[size:size + n] - self.sums[:n]) * self.down[:n])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every maximal run of bytes other than ASCII white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, side="right") - 1


_STEPS = mix64(np.arange(1, 6, dtype=np.uint64))


def word_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every run of five lower-cased words, in text order.

    A text of one to four words is one shingle as a whole.
    """
    data = LOWER[data]
    start, end, row = word_spans(data, offsets)
    if not len(start):
        return np.zeros(0, np.uint64), row
    words = Substrings(data).hashes(start, end)
    counts = np.bincount(row, minlength=len(offsets) - 1)
    past = np.cumsum(counts)[row]
    index = np.arange(len(words))
    padded = np.concatenate([words, np.zeros(4, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(5):
        total += np.where(index + k < past, padded[k:k + len(words)], np.uint64(0)) * (_STEPS[k] | np.uint64(1))
    full = (index + 5 <= past) | ((counts[row] < 5) & (index == past - counts[row]))
    return mix64(total[full]), row[full]
