"""Vectorised word splitting and hashing over Arrow text columns.

A word is a maximal run of characters other than space and the ASCII controls
from tab to carriage return. ``A``-``Z`` are lower-cased first unless case counts;
every other character is kept as it is. All of these characters are single bytes in UTF-8,
so the work is done on the column's bytes without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[32, *range(9, 14)]] = False

_BLOCK = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a column of texts.

    ``hashes[splits[i]:splits[i + 1]]`` are the 64-bit word hashes of text
    ``i`` in reading order.
    """

    hashes: np.ndarray
    splits: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset where each begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(bounds):
        bounds = np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", n_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``n_bytes`` of text, at least one row each."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + n_bytes)) - 1)
            end = min(end, batch.num_rows)
            yield batch.slice(first, end - first)
            first = end


def hashed_words(column: pa.Array | pa.ChunkedArray, lower: bool = True) -> Words:
    """Split every text into words and hash each word to 64 bits; without ``lower``, case counts.

    Words are read eight bytes at a time, so the cost is per word and not per
    byte; a very long word just takes more steps.
    """
    raw, bounds = text_bytes(column)
    if not len(raw):
        return Words(np.empty(0, np.uint64), np.zeros(len(bounds), np.int64))
    inside = _WORD_BYTE[raw]
    after = np.empty_like(inside)
    after[0] = False
    after[1:] = inside[:-1]
    after[bounds[:-1][bounds[:-1] < len(raw)]] = False  # a text does not go on from the one before it
    starts = np.flatnonzero(inside & ~after)
    before = np.empty_like(inside)
    before[-1] = False
    before[:-1] = inside[1:]
    before[bounds[1:][bounds[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~before) + 1
    padded = np.zeros(len(raw) + _BLOCK, np.uint8)
    padded[: len(raw)] = _LOWER[raw] if lower else raw
    eight = np.lib.stride_tricks.as_strided(padded[:_BLOCK].view(np.uint64), (len(raw) + 1,), (1,))
    left = ends - starts
    hashes = left.astype(np.uint64) * _ODD
    at, todo = starts, None
    while True:
        block = eight[at]
        short = left < _BLOCK
        drop = (np.where(short, _BLOCK - left, 0) * 8).astype(np.uint64)
        block = (block << drop) >> drop
        mixed = mix((hashes if todo is None else hashes[todo]) ^ block)
        if todo is None:
            hashes = mixed
        else:
            hashes[todo] = mixed
        more = np.flatnonzero(left > _BLOCK)
        if not len(more):
            return Words(hashes, np.searchsorted(starts, bounds))
        todo = more if todo is None else todo[more]
        at, left = at[more] + _BLOCK, left[more] - _BLOCK
