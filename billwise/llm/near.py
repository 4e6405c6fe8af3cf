"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents become sets of word shingles. Equal sets form one class, and only the
class with the smallest id is searched for. Classes that agree in a band of
their MinHash signature share a bucket. Members of a bucket are compared with a
few pivots of it, not with each other, which links nearly all of a large family.

Where a bucket then still holds several components, an exact prefix filter deals
with the rest: two sets that are similar enough share one of their rarest
shingles, so every pair left is either compared or ruled out.

A comparison reads the signatures batch by batch and stops as soon as the
chance that the pair is similar enough falls below a chosen miss probability.
Pairs that come through are verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.frames import staged
from billwise.llm.words import hashed_words, mix, text_slices
from billwise.session import ship_package

HASHES, BAND, BATCH = 128, 4, 32
PIVOTS = 3
MISS = 1e-4
PRINT = ["n_shingles", "print_a", "print_b"]
CELL_BITS = 22
#: Integers of 64 bits that tell sets apart before they are compared.
WORDS = 8
#: So many links make one task; a few tasks spare the many steps on them most of their shuffles.
LINKS_A_TASK = 1_000_000
_FACTORS = np.random.default_rng(7).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``size`` words of every text, as 64-bit hashes.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    words = hashed_words(texts)
    salted = [mix(words.hashes + np.uint64(k + 1)) * np.uint64(2 * k + 1) for k in range(size)]
    room = max(len(words.hashes) - size + 1, 0)
    runs = np.zeros(room, np.uint64)
    for k, s in enumerate(salted):
        runs += s[k : k + room]
    for start, end in zip(words.splits[:-1].tolist(), words.splits[1:].tolist()):
        if end - start >= size:
            yield np.unique(runs[start : end - size + 1])
        elif end > start:
            short = sum((salted[k][start + k : start + k + 1] for k in range(end - start)), np.full(1, end - start, np.uint64))
            yield mix(short)
        else:
            yield np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set of shingles."""
    least = np.full(HASHES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (_FACTORS[:, None] * shingles[at : at + 4096]).min(axis=1), out=least)
    return least


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document the size and fingerprint of its shingle set, its band keys and its signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = list(shingle_sets(batch.column("text"), size))
            least = np.array([signature(s) for s in sets])
            keys = np.zeros((len(sets), HASHES // BAND), np.uint64) + np.arange(HASHES // BAND, dtype=np.uint64)
            for k in range(BAND):
                keys = mix(keys ^ least[:, k::BAND])
            columns = [
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets]).view(np.int64)),
                pa.array(np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64).view(np.int64)),
                pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                pa.array([s.tobytes() for s in (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)], pa.binary()),
            ]
            yield pa.record_batch(columns, ["id", *PRINT, "keys", "signature"])

    schema = "n_shingles long, print_a long, print_b long, keys array<long>, signature binary"
    return docs.mapInArrow(sketch, f"id {docs.schema['id'].dataType.simpleString()}, {schema}")


def fewest_matches(percent: int, miss: float) -> dict[int, int]:
    """After each batch of hashes, the fewest matches with which a pair stays in.

    With every similarity equally likely beforehand, a pair with m of n matches
    reaches the similarity t with the chance that a binomial (n + 1, t) is at most m.
    """
    t, fewest = percent / 100, {}
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        fewest[n] = m
    return fewest


def likely_pairs(pairs: DataFrame, percent: int, miss: float) -> DataFrame:
    """Of ``pairs`` (a, b, signature_a, signature_b), those that the sequential comparison lets through."""
    fewest = fewest_matches(percent, miss)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, HASHES)
                for c in ("signature_a", "signature_b")
            )
            left, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for n, least in fewest.items():
                matches[left] += (a[left, n - BATCH : n] == b[left, n - BATCH : n]).sum(axis=1)
                left = left[matches[left] >= least]
            yield batch.select(["a", "b"]).take(pa.array(left))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.mapInArrow(compare, f"a {kind}, b {kind}")


def verified_pairs(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Of ``pairs`` (a, b, text_a, text_b), those whose full shingle sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_b"):
            sets = zip(shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size))
            linked = []
            for a, b in sets:
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.mapInArrow(verify, f"a {kind}, b {kind}")


def shown_lengths(n: int, percent: int) -> tuple[int, int]:
    """How many of its first shingles a set of ``n`` must show to find smaller sets, and to be found by larger ones.

    If two sets have k shingles in common, the first of these in any fixed order
    is followed by k - 1 more in both sets. So a set needs to show no more than
    its first n - k + 1, k being the fewest that a similar set of such a size shares.
    """
    return n - -(-n * percent // 100) + 1, n - -(-2 * n * percent // (100 + percent)) + 1


def shingle_cells(texts: DataFrame, size: int) -> np.ndarray:
    """How full the shingles of ``texts`` (component, text) make each cell, from 1 to 255, 0 if all are of one component.

    A shingle's first bits name its cell. Eight steps stand for a doubling.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = list(shingle_sets(batch.column("text"), size))
            at = (np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
            marks = np.repeat(batch.column("mark").to_numpy(), [len(s) for s in sets])
            order = np.lexsort((marks, at))
            at, marks = at[order], marks[order]
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])[: len(at)])
            last = np.append(first[1:], len(at)) - 1
            columns = (at[first], last - first + 1, marks[first], marks[last]) if len(at) else [at] * 4
            yield pa.record_batch([pa.array(c) for c in columns], ["cell", "n", "low", "high"])

    marked = texts.select("text", F.xxhash64("component").alias("mark"))
    counted = marked.mapInArrow(count, "cell long, n long, low long, high long").groupBy("cell")
    counted = counted.agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    counted = counted.where("low != high").select("cell", "n").toArrow()
    cells = np.zeros(1 << CELL_BITS, np.uint8)
    cells[counted.column("cell").to_numpy()] = np.minimum(8 * np.log2(counted.column("n").to_numpy()), 255)
    return cells


def prefix_pairs(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b) of different components in ``texts`` (id, component, text) that can be similar enough.

    No pair that is similar enough is missing. Shingles are ordered by how full
    their cells are, so that passages which many texts share come last and make
    no pairs. Those that only one component has come first and are not shown.
    Each set also has bits that tell whether an odd number of its shingles fall
    to them: two sets differ in at least as many shingles as they do in bits.
    """
    cells = texts.sparkSession.sparkContext.broadcast(shingle_cells(texts, size))

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, n_bytes=1_000_000):
            columns = [[np.empty(0, kind)] for kind in (np.int64, np.int64, np.int64, np.int64, bool)]
            odd = np.zeros((batch.num_rows, 64 * WORDS), bool)
            for row, shingles in enumerate(shingle_sets(batch.column("text"), size)):
                n = len(shingles)
                odd[row] = np.bincount((shingles % np.uint64(64 * WORDS)).astype(np.int64), minlength=64 * WORDS) & 1
                full = cells.value[shingles >> np.uint64(64 - CELL_BITS)]
                finds, found = shown_lengths(n, percent)
                order = np.lexsort((shingles, full))[:finds]
                order = order[full[order] > 0]
                at = np.arange(finds - len(order), finds)
                for column, part in zip(columns, (np.full(len(at), row), shingles[order].view(np.int64), np.full(len(at), n), at, at < found)):
                    column.append(part)
            rows, *rest = map(np.concatenate, columns)
            ends = batch.select(["id", "component"]).take(pa.array(rows))
            bits = np.packbits(odd, axis=1).view(np.int64)[rows].T
            yield pa.record_batch([*ends.columns, *map(pa.array, (*rest, *bits))], ["id", "component", "key", "n", "at", "found", *words])

    words = [f"bits_{k}" for k in range(WORDS)]

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component {kind}, key long, n long, at long, found boolean, {' long, '.join(words)} long"
    shown = texts.select("id", "component", "text").mapInArrow(show, schema)
    parts = shown.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    mains = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
    shown = shown.join(mains.where("parts > 1").select("key", "main.component").withColumnRenamed("component", "main"), "key")
    shown = shown.withColumn("main", F.col("component") == F.col("main"))
    # Members of a key's largest component never meet each other, so the work follows the pairs of different components.
    meets = F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    a = shown.withColumn("meets", F.explode(meets)).alias("a")
    b = shown.where("found").alias("b")
    shared = percent * (F.col("a.n") + F.col("b.n"))
    fits = (F.col("a.key") == F.col("b.key")) & (F.col("a.meets") == F.col("b.main")) & (F.col("a.component") != F.col("b.component"))
    fits &= (F.col("a.n") >= F.col("b.n")) & (100 * F.col("b.n") >= percent * F.col("a.n"))
    differing = sum(F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}"))) for w in words)
    fits &= (100 + percent) * differing <= (100 - percent) * (F.col("a.n") + F.col("b.n"))
    for side in "ab":
        fits &= (100 + percent) * (F.col(f"{side}.n") - F.col(f"{side}.at")) >= shared
    return a.join(b, fits).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """(id, component) of every end of ``links`` (a, b), the component being its smallest id.

    Every vertex hands its neighbours to the smallest of them, first the larger
    and then the smaller ones, until each component is a star around its
    smallest id. That takes a few steps even for long chains.
    """
    edges, before = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), None
    edges = staged(edges)
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        edges = edges.coalesce(ceil(state[0] / LINKS_A_TASK))
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = staged(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = staged(small.select("e.u", F.col("e.m").alias("v")).where("u != v").distinct())


def near_groups(
    docs: DataFrame, size: int = 5, percent: int = 80, miss: float = MISS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: (id, n_shingles, component_id, kept).

    Documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent``; ``component_id`` is the smallest
    id that links reach. Null and wordless texts are linked with nothing.
    Repeated rows count as one document; a row without id is linked only where
    an equal text has an id.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = staged(sketches(docs, size))
    classes = rows.where("n_shingles > 0").groupBy(*PRINT).agg(F.min("id").alias("id"))
    first = rows.join(classes, ["id", *PRINT], "left_semi").dropDuplicates(["id"])
    banded = first.select("id", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    buckets = staged(banded.join(shared, "key", "left_semi"))
    members = buckets.select("id").distinct()
    signatures = staged(first.select("id", "signature").join(members, "id", "left_semi"))
    texts = staged(docs.join(members, "id", "left_semi").dropDuplicates(["id"]))

    def similar(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(signatures.withColumnsRenamed({"id": side, "signature": f"signature_{side}"}), side)
        pairs = likely_pairs(pairs, percent, miss)
        for side in "ab":
            pairs = pairs.join(texts.withColumnsRenamed({"id": side, "text": f"text_{side}"}), side)
        return staged(verified_pairs(pairs, size, percent))

    # The same few members come first everywhere, so that few pairs link most.
    ways = [F.min(F.struct(F.xxhash64("id", F.lit(k)).alias("at"), "id")) for k in range(PIVOTS)]
    pivots = buckets.groupBy("key").agg(F.array_distinct(F.array(*ways)["id"]).alias("pivots"))
    met = staged(buckets.join(pivots, "key"))
    pairs = met.select("id", F.explode("pivots").alias("pivot")).where("id != pivot")
    links = similar(pairs.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct())
    components = staged(linked_components(links))
    # A pivot has met its whole bucket. The others are decided where all that are left are one component.
    rest = met.where(~F.array_contains("pivots", F.col("id"))).select("key", "id").join(components, "id", "left")
    rest = rest.select("key", "id", F.coalesce("component", "id").alias("component"))
    apart = rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    undecided = staged(rest.join(apart, "key", "left_semi").select("id", "component").distinct())
    if not undecided.isEmpty():
        found = similar(prefix_pairs(texts.join(undecided, "id"), size, percent))
        if not found.isEmpty():
            components = staged(linked_components(links.union(found)))
    named = classes.withColumnRenamed("id", "first")
    named = named.join(components.withColumnRenamed("id", "first"), "first", "left")
    named = named.select(*PRINT, F.coalesce("component", "first").alias("component_id"))
    own = rows.select("id", *PRINT).join(named, PRINT, "left")
    component = F.coalesce("component_id", "id")
    return own.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
