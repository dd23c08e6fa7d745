"""Words and word shingles of whole text columns, as NumPy arrays over the column's UTF-8 bytes.

A word is a run of bytes other than ASCII white space (space and ``\\x09``-``\\x0D``). A word's hash
is a polynomial of its bytes modulo 2**64 followed by a bit mixer, so one running sum over a block
of texts yields the hash of every word in it. No text is copied into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18  # texts handled at once; one longer text is a block of its own

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15


class Block(NamedTuple):
    """Consecutive texts of a column: ``rows`` first and last row, bytes, and each text's bounds."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte bounds of every word of a block, and the index of each text's first word (plus an end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of ``column`` in blocks of about ``limit`` bytes; a null text is an empty one."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Block(slice(row, end), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def split_words(data: np.ndarray, bounds: np.ndarray, space: np.ndarray = SPACE) -> Words:
    """Words of the texts in ``data``; ``space`` marks the byte values that part words."""
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64))
    solid = ~space[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = solid[edges]
    stops = np.empty(len(data), bool)
    stops[:-1] = solid[:-1] & ~solid[1:]
    stops[-1] = solid[-1]
    stops[edges - 1] = solid[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHasher:
    """Hashes of byte spans of a block; keeps its tables of powers, so make one per task."""

    def __init__(self, fold: np.ndarray = LOWER):
        self.fold = fold
        self.powers, self.inverses = _power_tables(BLOCK_BYTES + 1)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``data[starts:ends]`` after mapping each byte through ``fold``."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        powers, inverses = self.powers, self.inverses
        if len(data) >= len(powers):
            powers, inverses = _power_tables(len(data) + 1)  # for one very long text; not kept
        sums = np.zeros(len(data) + 1, np.uint64)
        values = self.fold[data].astype(np.uint64)
        values += np.uint64(1)
        values *= powers[: len(data)]
        np.cumsum(values, out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverses[starts])


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``size`` positions."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        tables.append(np.multiply.accumulate(factors))
    return tables[0], tables[1]


def shingles(hashes: np.ndarray, first: np.ndarray, width: int, whole_if_short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the index of each text's first run (plus an end).

    A text with some words but fewer than ``width`` has one run, all its words, if
    ``whole_if_short``, else none. Equal runs of one text repeat in the result.
    """
    counts = np.diff(first)
    runs = np.maximum(counts - width + 1, 0)
    short = (counts > 0) & (counts < width) if whole_if_short else np.zeros(len(counts), bool)
    runs = np.where(short, 1, runs)
    bounds = np.concatenate(([0], np.cumsum(runs)))
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(bounds[-1]) - bounds[text] + first[text]
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    out = np.zeros(len(at), np.uint64)
    is_short = short[text]
    for k in range(width):
        word = padded[at + k]
        if short.any():
            word = np.where(is_short & (k >= counts[text]), np.uint64(0), word)
        out = out * np.uint64(0xD6E8FEB86659FD93) + word
    return mix(out), bounds
