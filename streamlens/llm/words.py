"""Word fingerprints of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than ASCII white space.  Words, word n-grams
and word windows are named by 64-bit fingerprints, so tasks never build
Python objects per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer text is still handled whole.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """Fingerprints of all words of a column; row i owns ``splits[i]:splits[i+1]``.

    ``starts`` and ``ends`` are the words' places among all bytes of the column.
    """

    values: np.ndarray
    splits: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches between rows so that each holds about ``limit`` text bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offset at which each row starts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread fingerprints over all 64 bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Spans:
    """Polynomial fingerprints of any stretches of ``values``."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self.sums[1:])
        self.shift = _powers(_INVERSE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial fingerprint of ``values[start:end]`` for each span."""
    return Spans(values)(starts, ends)


def words(column: pa.Array, lower: bool = False) -> Words:
    """Fingerprint every word of a text column (null: no words)."""
    data, offsets = text_bytes(column)
    return words_in(_LOWER[data] if lower else data, offsets)


def words_in(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Fingerprint every word of rows of bytes."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _SPACE[data]
    first = ~blank[1:-1] & blank[:-2]
    last = ~blank[1:-1] & blank[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = ~blank[1:-1][edges]
    last[edges - 1] = ~blank[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(spans(_BYTE_VALUES[data], starts, ends), np.searchsorted(starts, offsets), starts, ends)


def windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of the ``width`` words from each start; order matters."""
    return spans(values, starts, starts + width)


def rows_of(splits: np.ndarray) -> np.ndarray:
    """Row number of each word."""
    return np.repeat(np.arange(len(splits) - 1), np.diff(splits))


def window_starts(splits: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows that fit into one row, with their rows."""
    counts = np.maximum(np.diff(splits) - width + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.concatenate([[0], np.cumsum(counts)])[:-1]
    return np.arange(len(rows)) - before[rows] + splits[:-1][rows], rows
