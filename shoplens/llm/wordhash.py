"""Hashes of words and word shingles, computed over whole Arrow batches with numpy.

Texts are read as UTF-8 bytes straight from the Arrow buffers.  Every word gets
a 64-bit polynomial hash from one running sum over the bytes, so the cost does
not depend on how many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in pieces of about this many bytes, which bounds the memory of a task.
PIECE_BYTES = 1 << 20

_random = np.random.default_rng(20240607)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_PLACE_CODES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row bounds in the bytes) for runs of rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + PIECE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the words between white space: (word hashes, first byte of each, word bounds of each row)."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = _IS_WORD[data]
    opens = word[1:-1] & ~word[:-2]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    opens[inner] = word[1:-1][inner]
    starts = np.flatnonzero(opens)
    closes = word[1:-1] & ~word[2:]
    closes[inner[inner > 0] - 1] = word[1:-1][inner[inner > 0] - 1]
    ends = np.flatnonzero(closes) + 1
    powers = np.full(len(data) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    back = np.full(len(data) + 1, _INVERSE, dtype=np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    return mix((sums[ends] - sums[starts]) * back[starts]), starts, np.searchsorted(starts, bounds)


def hash_shingles(words: np.ndarray, word_bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` words, or all words of a shorter row: (hashes, shingle bounds of each row)."""
    counts = np.diff(word_bounds)
    n_shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(n_shingles)))
    first = np.arange(bounds[-1]) + np.repeat(word_bounds[:-1] - bounds[:-1], n_shingles)
    end = np.repeat(word_bounds[1:], n_shingles)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = np.zeros(len(first), np.uint64)
    for place in range(size):
        total += np.where(first + place < end, padded[first + place] * _PLACE_CODES[place], np.uint64(0))
    return mix(total), bounds
