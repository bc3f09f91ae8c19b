"""Vectorised 64-bit hashes of words and word n-grams over whole Arrow text columns.

Words are maximal runs of bytes other than space and \\t to \\r in the UTF-8 text, so they never need
to be decoded. All functions work on bounded blocks of documents: memory follows the block, or the
longest single document, never the column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
_LOWER_BYTE_VALUE = _BYTE_VALUE.copy()
_LOWER_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls up to twice the usual block."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


@dataclass
class WordBlock:
    """Words of consecutive documents: document i holds words first[i] to first[i + 1]."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and the UTF-8 bytes of a string column; null reads as empty."""
    column = column.cast(pa.large_string()) if column.null_count == 0 else column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return bounds, np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def word_blocks(column: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Words and their hashes, a block of documents at a time. lower: A-Z count as a-z."""
    bounds, data = text_buffers(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield _hashed(slice(row, stop), bounds[row : stop + 1] - bounds[row], data[bounds[row] : bounds[stop]], lower)
        row = stop


def _hashed(rows: slice, bounds: np.ndarray, data: np.ndarray, lower: bool) -> WordBlock:
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    breaks = np.zeros(n + 1, dtype=bool)
    breaks[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER_BYTE_VALUE if lower else _BYTE_VALUE)[data] * _powers_of(_BYTE_BASE, n), out=total[1:])
    back = _powers_of(pow(_BYTE_BASE, -1, 1 << 64), n + 1)
    hashes = mix((total[ends] - total[starts]) * back[starts])
    return WordBlock(rows, data, starts, ends, hashes, np.searchsorted(starts, bounds))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive words, one for each start, built by doubling."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    count = len(words) - n + 1
    result, done, part, width = np.zeros(count, dtype=np.uint64), 0, words, 1
    while True:
        if n & width:
            result += part[done : done + count] * np.uint64(pow(_WORD_BASE, done, 1 << 64))
            done += width
        if done == n:
            return mix(result)
        part = part[:-width] + part[width:] * np.uint64(pow(_WORD_BASE, width, 1 << 64))
        width *= 2
