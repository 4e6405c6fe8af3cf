"""Periodic runs of words, found by catching squares while the words arrive.

A run is a stretch of words that repeats its first words at least three times
over. As soon as a block of 2, 4, 8, … words is complete, a catcher sits on it.
Every further word ends a suffix of each of these lengths, and the suffix is
compared with the one catcher that lies a block back. Where they agree, a word
sequence has come twice in a row, and the square is grown to both sides until it
is the whole run.

Suffixes are compared by hashes of doubling length. The words of many texts are
appended at a time, so that each comparison is one array operation for all of them;
a word of its own between two texts keeps them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.words import hashed_words, mix, text_slices
from billwise.session import ship_package

SHORTEST = 24
TIMES = 3
SLICE_BYTES = 2_000_000
_GAP = np.uint64(0xA24BAED4963EE407)
RUNS = "array<struct<start:long,length:long,period:long>>"


def _suffixes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Per power of two the hashes of that many words from each place on; those past the end equal no other."""
    levels = [words]
    for level in range(longest):
        block, last = 1 << level, levels[-1]
        joined = mix(np.arange(len(words), dtype=np.uint64) * _GAP + np.uint64(level))
        if len(last) > block:
            joined[:-block] = mix(mix(last[:-block] ^ _GAP) + last[block:])
        levels.append(joined)
    return levels


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on, or before them with ``back``."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        block, hashes = 1 << level, levels[level]
        todo = np.arange(len(a))
        while len(todo):
            x, y = (p[todo] - length[todo] - block if back else p[todo] + length[todo] for p in (a, b))
            todo = todo[(x >= 0) & (hashes[np.maximum(x, 0)] == hashes[np.maximum(y, 0)])]
            length[todo] += block
            if level < len(levels) - 1:
                break
    return length


def _caught(hashes: np.ndarray, block: int, nearest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``block`` words equal those under a catcher, and the catchers' places.

    The catcher lies one to two blocks back or, with ``nearest``, less than one.
    Of a row of such places that belong to one square, only the first is given.
    """
    place = np.arange(len(hashes))
    catcher = place // block * block - (0 if nearest else block)
    equal = (catcher >= 0) & (catcher < place)
    equal[equal] = hashes[place[equal]] == hashes[catcher[equal]]
    first = equal.copy()
    first[block:] &= ~equal[:-block]
    return catcher[first], place[first]


def periodic_runs(
    words: np.ndarray, splits: np.ndarray, shortest: int = SHORTEST, times: int = TIMES
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs in texts of hashed words, by text, start and period.

    Text i has the words from ``splits[i]`` to ``splits[i + 1]``. A run has at
    least ``shortest`` words and ``times`` periods (three or more); its period is
    the smallest it has, and no neighbouring word continues it.
    """
    sizes = np.diff(splits)
    longest = int(sizes.max(initial=0))
    none = np.empty(0, np.int64)
    if longest < max(shortest, times):
        return none, none, none, none
    starts = splits[:-1] + np.arange(1, len(splits))  # places in the stream, which has a gap before each text
    stream = mix(np.arange(len(words) + len(splits), dtype=np.uint64) ^ _GAP)
    stream[np.repeat(starts - splits[:-1], sizes) + np.arange(splits[0], splits[-1])] = words[splits[0] : splits[-1]]
    # A run of the shortest kind always covers a whole block of this size and, one period on, its copy.
    least = max((2 * shortest // 3 + 1) // 2, 1).bit_length() - 1
    levels = _suffixes(stream, max(least, (longest // times).bit_length()))
    found = [_caught(levels[least], 1 << least, nearest=True)]
    found += [_caught(levels[level], 1 << level, nearest=False) for level in range(least, len(levels))]
    a, b = (np.concatenate(side) for side in zip(*found))
    period = b - a
    start = a - _common(levels, a, b, back=True)
    length = b + _common(levels, a, b, back=False) - start
    whole = length >= np.maximum(shortest, times * period)
    start, length, period = start[whole], length[whole], period[whole]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    text = np.searchsorted(starts, start, "right") - 1
    return text, start - starts[text], length, period


def collapsed_runs(
    docs: DataFrame, shortest: int = SHORTEST, times: int = TIMES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: (id, runs, collapsed).

    ``runs`` lists (start, length, period) in words, by start and period. In
    ``collapsed`` every run keeps its first period only, words being joined by one
    space. Case counts. Null counts as empty and has no runs; every row is treated
    on its own, so repeated rows and ids stay as they are.
    """
    ship_package(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, n_bytes=SLICE_BYTES):
            hashed = hashed_words(batch.column("text"), lower=False)
            text, *spans = periodic_runs(hashed.hashes, hashed.splits, shortest, times)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            kept = []
            for row, raw in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                words = (raw or b"").split()
                if cuts[row] < cuts[row + 1]:
                    keep = np.ones(len(words), bool)
                    for k in range(cuts[row], cuts[row + 1]):
                        start, length, period = (int(s[k]) for s in spans)
                        keep[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                kept.append(b" ".join(words))
            runs = pa.StructArray.from_arrays([pa.array(s, pa.int64()) for s in spans], ["start", "length", "period"])
            yield pa.record_batch(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "runs", "collapsed"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(collapse, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)
