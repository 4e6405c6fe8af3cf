"""Language-model scores from a Bloom filter of quantised n-gram counts.

The counts of all words and word pairs of the training texts are rounded down
to powers of two. An n-gram with the n-th power is put into a Bloom filter
together with each number from 1 to n, so that asking for 1, 2, 3, … until the
filter says no gives the count back. The filter holds every n-gram and grows with
their number. It is sent to all workers in volumes of 64 MB, which they read one
after the other, so that no process ever holds more than one.

Exact word counts give the plain baseline beside the model. Words that make up
over a millionth of the corpus, at most a million, travel with the filter; the
others are joined to their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.frames import staged
from billwise.llm.words import hashed_words, mix, text_slices
from billwise.session import ship_package

END = np.uint64(0x5EED0FE7D)
SEGMENT_BITS, SEGMENTS = 19, 10
FILTER_BITS = 1 << (SEGMENT_BITS + SEGMENTS)
#: A full filter holds an n-gram that it was never given in less than one of a thousand cases.
BITS_PER_ENTRY = 16
PROBES = 7
COMMON = 1 << 20
PAIR_WEIGHT = 0.1
HELD = 4_000_000
PART_TOKENS = 1 << 32
SAMPLE_BITS = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each closed by an end token, and where each text begins."""
    words = hashed_words(texts)
    bounds = words.splits + np.arange(len(words.splits))
    out = np.full(bounds[-1], END, np.uint64)
    ends = np.zeros(len(out), bool)
    ends[bounds[1:] - 1] = True
    out[~ends] = words.hashes
    return out, bounds


def pairs_of(words: np.ndarray) -> np.ndarray:
    """Hashes of every token with the one before; a text's first follows an end."""
    before = np.concatenate([[END], words[:-1]]).astype(np.uint64)
    return mix(mix(before) + words)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _counted(batches: Iterator[pa.RecordBatch], grams) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts of what ``grams`` makes of the tokens, summed over as many slices as fit."""
    held, size = [], 0
    for batch in text_slices(batches):
        held.append(np.unique(grams(tokens(batch.column("text"))[0]), return_counts=True))
        size += len(held[-1][0])
        if size > HELD:
            yield _summed(*map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield _summed(*map(np.concatenate, zip(*held)))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all tokens of ``texts`` (text), words as hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, n in _counted(batches, lambda t: t):
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _probes(grams: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the segment of each of ``grams`` begins, which its first bits name, and the first place and step of its probes there."""
    mixed = mix(grams + np.uint64(level * int(_STEP) % 2**64))
    return (grams >> np.uint64(64 - SEGMENTS)) << np.uint64(SEGMENT_BITS), mixed, (mixed >> np.uint64(32)) | np.uint64(1)


def _positions(grams: np.ndarray, level: int) -> Iterator[np.ndarray]:
    """Places in the filter of ``grams`` at ``level``."""
    base, place, step = _probes(grams, level)
    for _ in range(PROBES):
        yield base + (place & np.uint64((1 << SEGMENT_BITS) - 1))
        place = place + step


@dataclass
class CountFilter:
    """A volume of the Bloom filter, which gives back quantised counts."""

    bits: np.ndarray

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The middle of the range in which each gram's count lies, 0 for those that are not held."""
        levels, left, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 0
        while len(left):
            level += 1
            base, place, step = _probes(grams[left], level)
            for _ in range(PROBES):  # most n-grams that are not held leave at the first probes
                at = base + (place & np.uint64((1 << SEGMENT_BITS) - 1))
                held = (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                left, base, place, step = left[held], base[held], (place + step)[held], step[held]
            levels[left] = level
        low = 2.0 ** (levels - 1)
        return np.where(levels > 0, np.sqrt(low * (2 * low - 1)), 0.0)


def _single(words: np.ndarray) -> np.ndarray:
    """Words as n-grams of their own, apart from pairs."""
    return mix(words ^ _STEP)


def pair_entries(texts: DataFrame) -> int:
    """How many entries the word pairs of ``texts`` (text) take in the filter, from those whose hash falls in a 256th."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, n in _counted(batches, lambda t: (p := pairs_of(t))[mix(p) >> np.uint64(64 - SAMPLE_BITS) == 0]):
            yield pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    counts = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return (counts.agg(F.sum(F.floor(F.log2("n")) + 1)).first()[0] or 0) << SAMPLE_BITS


def volume_of(grams: np.ndarray, volumes: int) -> np.ndarray:
    """The volume of the filter that holds each of ``grams``."""
    return (grams & np.uint64(0xFFFFFFFF)) % np.uint64(volumes)


def count_filter(texts: DataFrame, n_tokens: int, volumes: int) -> Iterator[CountFilter]:
    """The ``volumes`` of the filter of all words and word pairs of ``texts`` (text), one after the other.

    N-grams are dealt out by hash, each part of the filter being built from
    those that fall into it.
    """
    parts = np.uint64(ceil(n_tokens / PART_TOKENS / volumes) or 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _counted(batches, lambda t: np.concatenate([_single(t), pairs_of(t)])):
            segment = (volume_of(grams, volumes) << np.uint64(SEGMENTS)) + (grams >> np.uint64(64 - SEGMENTS))
            part = (mix(grams) >> np.uint64(8)) % parts
            place = segment * parts + part
            order = np.argsort(place, kind="stable")
            place, grams, n = place[order], grams[order], np.minimum(n[order], 2**32 - 1).astype(np.uint32)
            cuts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])).tolist() + [len(place)]
            first = place[cuts[:-1]]
            yield pa.record_batch(
                [
                    pa.array((first // parts).astype(np.int64)),
                    pa.array((first % parts).astype(np.int64)),
                    pa.array([grams[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    pa.array([n[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                ],
                ["segment", "part", "grams", "counts"],
            )

    def fill(rows: pa.Table) -> pa.Table:
        grams = np.frombuffer(b"".join(rows.column("grams").to_pylist()), np.uint64)
        grams, n = _summed(grams, np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.uint32).astype(np.int64))
        bits = np.zeros(1 << SEGMENT_BITS, bool)
        levels, level = np.log2(n).astype(np.int64) + 1, 0
        while len(grams):
            level += 1
            for places in _positions(grams, level):
                bits[places & np.uint64((1 << SEGMENT_BITS) - 1)] = True
            grams, levels = grams[levels > level], levels[levels > level]
        return pa.table({"segment": rows.column("segment")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    def merge(rows: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(b.as_py(), np.uint8) for b in rows.column("bits")])
        return pa.table({"segment": rows.column("segment")[:1], "bits": [bits.tobytes()]})

    counted = texts.select("text").mapInArrow(count, "segment long, part long, grams binary, counts binary")
    filled = counted.groupBy("segment", "part").applyInArrow(fill, "segment long, bits binary")
    merged = staged(filled.groupBy("segment").applyInArrow(merge, "segment long, bits binary"))
    for volume in range(volumes):
        bits = np.zeros((1 << SEGMENTS, (1 << SEGMENT_BITS) // 8), np.uint8)
        for row in merged.where(F.shiftright("segment", SEGMENTS) == volume).toLocalIterator():
            bits[row["segment"] % (1 << SEGMENTS)] = np.frombuffer(row["bits"], np.uint8)
        yield CountFilter(bits.reshape(-1))


def held_counts(volumes: list[Broadcast], *asked: np.ndarray) -> list[np.ndarray]:
    """The counts of several arrays of n-grams, with one volume in memory at a time."""
    found = [np.zeros(len(grams)) for grams in asked]
    for k, volume in enumerate(volumes):
        # ``value`` would keep every volume; a single one may stay.
        held = volume.value if len(volumes) == 1 or not getattr(volume, "_path", None) else volume.load_from_path(volume._path)
        for grams, counts in zip(asked, found):
            here = np.flatnonzero(volume_of(grams, len(volumes)) == k)
            counts[here] = held.counts(grams[here])
    return found


def scored_texts(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its log10 probabilities under the model and the baseline.

    Learns from the rows whose boolean column ``training`` is true. Tokens are
    words with A-Z in lower case, and an end; null counts as empty and has the end
    only. The baseline gives every token (c + 1) / (N + V + 1); the model mixes that,
    from the filter's counts, with the share of the token after the one before
    it. Without training texts nothing is known. Repeated rows are scored each.

    Returns (id, training, n_tokens, n_known, train_tokens, base_score, score).
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(training).alias("training"), F.col(text_col).alias("text"))
    known = docs.where("training")
    words = staged(word_counts(known))
    low = F.pow(F.lit(2.0), F.floor(F.log2("n")))
    sums = F.sum("n"), F.count(F.lit(1)), F.sum(F.floor(F.log2("n")) + 1), F.sum(F.sqrt(low * (2 * low - 1)))
    total, distinct, entries, rounded = (v or 0 for v in words.agg(*sums).first())
    volumes = ceil((entries + pair_entries(known)) * BITS_PER_ENTRY / FILTER_BITS) or 1
    common = words.where(F.col("n") * COMMON > total).toArrow().sort_by("word")
    common_words, common_counts = (common.column(c).to_numpy() for c in ("word", "n"))
    shared = spark.sparkContext.broadcast((common_words, common_counts))
    grams = [spark.sparkContext.broadcast(volume) for volume in count_filter(known, total, volumes)]
    # The model's counts are rounded, so their own sum makes its chances add up to one.
    norm, rounded_norm = float(total + distinct + 1), float(rounded + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = shared.value
        for batch in text_slices(batches):
            said, bounds = tokens(batch.column("text"))
            each, which = np.unique(said, return_inverse=True)
            at = np.minimum(np.searchsorted(words, each.view(np.int64)), max(len(words) - 1, 0))
            is_common = words[at] == each.view(np.int64) if len(words) else np.zeros(len(each), bool)
            base = np.where(is_common, np.log10((counts[at] + 1) / norm), 0.0) if len(words) else np.zeros(len(each))
            alone, start, pairs = held_counts(grams, _single(each), _single(np.array([END])), pairs_of(said))
            before = np.concatenate([start, alone[which[:-1]]])
            # A pair is no more frequent than either of its words, and unknown if one of them is.
            follows = np.minimum(np.minimum(pairs, before), alone[which]) / np.maximum(before, 1)
            chance = np.log10((1 - PAIR_WEIGHT) * (alone[which] + 1) / rounded_norm + PAIR_WEIGHT * follows)
            first, rare = bounds[:-1], ~is_common[which]
            columns = {
                "id": batch.column("id"),
                "training": batch.column("training"),
                "n_tokens": np.diff(bounds),
                "common_known": np.add.reduceat(~rare, first, dtype=np.int64),
                "common_score": np.add.reduceat(base[which], first),
                "score": np.add.reduceat(chance, first),
                "rare": pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(rare)])[bounds], pa.int32()), pa.array(said[rare].view(np.int64))
                ),
            }
            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))

    schema = "training boolean, n_tokens long, common_known long, common_score double, score double, rare array<long>"
    scores = docs.mapInArrow(score, f"id {docs.schema['id'].dataType.simpleString()}, {schema}")
    scores = staged(scores.withColumn("row", F.monotonically_increasing_id()))
    n = F.coalesce("n", F.lit(0))
    rest = (
        scores.select("row", F.explode("rare").alias("word"))
        .join(words, "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("known"), F.sum(F.log10((n + 1) / norm)).alias("rest"))
    )
    return scores.join(rest, "row", "left").select(
        F.col("id").alias(id_col),
        F.col("training").alias(training),
        "n_tokens",
        (F.col("common_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        "score",
    )
