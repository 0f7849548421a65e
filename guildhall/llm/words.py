"""Words of whole Arrow text columns as 64-bit hashes, computed with NumPy.

A word is a run of characters other than ASCII white space (space and the
characters 9 to 13).  Hashing works on the UTF-8 bytes of many rows at once, in
blocks of bounded size.  The hash of a word depends on its bytes alone, not on the
text, block or task that it is found in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; the power tables hold one entry for each.
BLOCK = 1 << 19
#: Bytes of text handled at once where rows are short enough.
SLICE = 2 << 20

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that related inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(texts: pa.Array, most: int = SLICE) -> Iterator[pa.Array]:
    """The column in runs of rows that hold at most ``most`` bytes, or one row."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        stop = max(stop, start + 1)
        yield texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and where each row starts; null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, kind)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data - np.uint8(9)) < 5)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of every word; no word reaches over two rows."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    solid = ~is_space(data)
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[rows] = solid[rows]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    before = rows[rows > 0] - 1
    last[before] = solid[before]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class WordHasher:
    """Turns a text column into word hashes; ``lower`` folds A-Z to a-z first."""

    def __init__(self, lower: bool = True):
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if lower:
            self.values[65:91] = self.values[97:123]
        self._tables(BLOCK)

    def _tables(self, n: int) -> None:
        self.up, self.down = _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1)

    def hash_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomial over each word's bytes, from running sums over a block."""
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, side="right")))
            base, size = starts[i], int(ends[j - 1] - starts[i])
            if size >= len(self.up):  # one word longer than a block
                self._tables(size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(self.values[data[base:base + size]] * self.up[:size], out=sums[1:])
            a, b = starts[i:j] - base, ends[i:j] - base
            out[i:j] = (sums[b] - sums[a]) * self.down[a]
            i = j
        return mix(out)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each row's words start."""
        data, offsets = text_bytes(texts)
        starts, ends = word_spans(data, offsets)
        return self.hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and where each row's runs start.

    A row with some words, but fewer than ``n``, has its whole sequence as one run.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    rows = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(ends[-1]) - ends[rows] + offsets[rows]
    left = offsets[rows + 1] - at
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        word = hashes[np.minimum(at + k, max(len(hashes) - 1, 0))]
        out = out * np.uint64(_BASE) + np.where(left > k, word, np.uint64(0))
    return mix(out), ends
