"""Cut texts into units that tokenizers treat one by one, so that recurring ones are encoded once.

A unit starts at a text's start, or at a space or line end that follows a visible character. Tokens
never span such a place: they may start with white space, but none has any after another character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tickline.llm.word_hashes import text_buffers

BLOCK_BYTES = 8 << 20


def balanced_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Rows in order, as many at a time as make up about block_bytes of text; a longer text comes alone."""
    bounds, _ = text_buffers(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield slice(row, stop)
        row = stop


def text_units(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All units of a string column in order, dictionary-encoded, and where each row's units start (one more
    than rows). Null and empty texts have none."""
    bounds, data = text_buffers(column)
    data = data[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    # Of other letters, those of two bytes count as visible, except for the block that holds white space.
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & visible[:-1]
    cut[bounds] = True
    places = np.flatnonzero(cut)
    offsets, text = pa.py_buffer(places.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    units = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, offsets, text]) if len(data) else pa.array([], pa.large_string())
    return units.dictionary_encode(), np.searchsorted(places, bounds)


def sums_by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each row's values, for rows that start at first."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[first[1:]] - total[first[:-1]]


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places starts[i], starts[i] + 1, ... of every i, counts[i] of them each."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)
