"""Terms of whole text columns: their exact spellings, ASCII letters lower-cased, with integer codes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barsmith.llm.words import LOWER, blocks, split_words

BLOCK_BYTES = 1 << 23  # texts handled at once; one longer text is a block of its own

# Bytes that part terms: all of ASCII but letters, or but letters and digits. Other characters belong to terms.
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[[*range(65, 91), *range(97, 123)]] = False
NOT_LETTERS_OR_DIGITS = NOT_LETTERS.copy()
NOT_LETTERS_OR_DIGITS[48:58] = False


class Terms(NamedTuple):
    """Terms of consecutive texts: the column's rows, and each term's text (from 0) and code in ``names``."""

    rows: slice
    text: np.ndarray
    code: np.ndarray
    names: pa.Array


def coded_terms(column: pa.Array, apart: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[Terms]:
    """Every term of the texts of ``column``, in order, block by block; a null text has none."""
    for block in blocks(column, limit):
        words = split_words(block.data, block.bounds, apart)
        letters = LOWER[block.data[~apart[block.data]]]
        offsets = np.concatenate((np.zeros(1, np.int64), np.cumsum(words.ends - words.starts)))
        spelled = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        yield Terms(block.rows, text, spelled.indices.to_numpy().astype(np.int64), spelled.dictionary)


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct ``keys`` in order with how often each occurs, and with the sum of its ``weights`` if given."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] - 1)) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(starts, append=len(keys))
    if weights is None:
        return ordered[starts], times
    return ordered[starts], times, np.add.reduceat(weights[order], starts) if len(keys) else weights
