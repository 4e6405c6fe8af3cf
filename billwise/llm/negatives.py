"""Hard negatives for contrastive training, found by scanning vectors dimension by dimension.

Vectors lie in blocks, one column per dimension. For an anchor, the dimensions are
read in the order of its largest components. What the dimensions not yet read can
still add lies between two bounds, which follow from each dimension's smallest and
largest value in the block; a vector leaves the bitmap of candidates as soon as its
bounds exclude it. What is left in the end has its exact score.

Anchors are sent to the blocks in groups of bounded size, one scan for each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from billwise.llm.frames import staged
from billwise.session import ship_package
from billwise.sinks.tables import fresh_run_folder

BLOCK_VALUES = 1 << 21
GROUP_VALUES = 1 << 21
STEPS = (8, 16, 32)


class Block:
    """Vectors stored by dimension, with the range of values in each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scores(
        self, anchor: np.ndarray, allowed: np.ndarray, possible: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Places of the vectors that stay candidates to the end, and their inner products with ``anchor``.

        ``allowed`` marks the candidates at the start; ``possible`` says from lower
        and upper bounds of the scores which may stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.low, anchor * self.high
        least, most = (
            np.concatenate([np.cumsum(side(*ends)[order][::-1])[::-1], [0.0]]) for side in (np.minimum, np.maximum)
        )
        left, partial, read = np.flatnonzero(allowed), None, 0
        for end in (*(step for step in STEPS if step < len(order)), len(order)):
            dims = order[read:end]
            added = anchor[dims] @ (self.columns[dims] if partial is None else self.columns[np.ix_(dims, left)])
            partial = added[left] if partial is None else partial + added
            read = end
            stay = possible(partial + least[end], partial + most[end])
            left, partial = left[stay], partial[stay]
            if not len(left):
                break
        return left, partial


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[Block]:
    """The rows of ``batches`` (id, label, vector) in blocks, vectors filled up with zeros or cut to ``dims``."""
    held, size = [], 0

    def block() -> Block:
        rows = pa.Table.from_batches(held)
        return Block(rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"), dims))

    for batch in batches:
        held.append(batch)
        size += batch.num_rows * dims
        if size >= BLOCK_VALUES:
            yield block()
            held, size = [], 0
    if size:
        yield block()


def _matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """A row per vector, filled up with zeros or cut to ``dims`` components."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), dims))
    column = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row, fits = np.repeat(np.arange(len(lengths)), lengths), column < dims
    out[row[fits], column[fits]] = vectors.flatten().to_numpy()[fits]
    return out


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:n]


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    An anchor is a row of ``vectors`` for which ``is_anchor`` is true. Its
    positives are the ``positives`` other rows of its label with the highest inner
    product. For each, the ``negatives`` highest rows of other labels are mined whose
    score is within ``window``, in percent of the positive's. Ties go to the smaller id.

    Ids and labels are whole numbers. Rows without id, label or vector, or with a null
    or non-finite component, take no part. Rows that share an id count as one, that with the smallest label and
    vector. A short vector counts as filled up with zeros. Scores are exact for
    whole-number components; others are subject to rounding.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    components = F.col(vector_col).cast("array<double>")
    sound = F.forall(components, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(F.col(label_col).cast("long").alias("label"), components.alias("vector"), is_anchor.alias("anchor")).alias("row"),
    ).where(F.col("id").isNotNull() & F.col("row.label").isNotNull() & sound)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = staged(rows.repartition(parts, "id").groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    anchors = rows.where("anchor").drop("anchor")
    n_anchors, dims = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    found = fresh_run_folder(spark, "corpus", "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    groups = ceil(n_anchors * max(dims or 0, 1) / GROUP_VALUES)
    for group in range(groups):
        asked = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group)
        mined = _mined(rows.drop("anchor"), asked, max(dims, 1), positives, negatives, window)
        mined.write.mode("append").parquet(found)
    if not groups:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found)


def _mined(rows: DataFrame, anchors: DataFrame, dims: int, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """Hard negatives of a group of anchors that fits into memory."""
    asked = anchors.toArrow()
    ids, labels = (asked.column(c).to_numpy() for c in ("id", "label"))
    queries = _matrix(asked.column("vector"), dims)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The closest rows of its own label that a part of the table has for each anchor."""
        best = [(np.empty(0), np.empty(0, np.int64))] * len(ids)
        for block in _blocks(batches, dims):
            own = {label: block.labels == label for label in np.unique(block.labels)}
            for k, query in enumerate(queries):
                if labels[k] not in own:
                    continue
                known = best[k][0]

                def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    sure = np.concatenate([known, low])
                    return high >= np.partition(sure, -positives)[-positives] if len(sure) > positives else high >= -np.inf

                at, scores = block.scores(query, own[labels[k]] & (block.ids != ids[k]), possible)
                scores, others = np.concatenate([known, scores]), np.concatenate([best[k][1], block.ids[at]])
                first = _best(scores, others, positives)
                best[k] = scores[first], others[first]
        size = [len(s) for s, _ in best]
        if sum(size):
            scores, others = (np.concatenate(side) for side in zip(*best))
            yield pa.record_batch([pa.array(np.repeat(ids, size)), pa.array(others), pa.array(scores)], ["anchor_id", "other_id", "score"])

    def top(found: DataFrame, group: list[str], n: int) -> DataFrame:
        place = F.row_number().over(W.partitionBy(*group).orderBy(F.desc("score"), "other_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= n)

    pairs = rows.mapInArrow(near, "anchor_id long, other_id long, score double")
    pairs = top(pairs, ["anchor_id"], positives).toArrow().sort_by([("anchor_id", "ascending"), ("rank", "ascending")])
    pair_anchor, pair_other, pair_score = (pairs.column(c).to_numpy() for c in ("anchor_id", "other_id", "score"))
    firsts, ends = (np.searchsorted(pair_anchor, ids, side) for side in ("left", "right"))

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The highest rows within the window of each anchor and positive that a part of the table has."""
        best = [(np.empty(0), np.empty(0, np.int64))] * len(pair_anchor)
        for block in _blocks(batches, dims):
            for k, query in enumerate(queries):
                own = np.arange(firsts[k], ends[k])
                if not len(own):
                    continue
                floor, ceiling = (percent * pair_score[own][:, None] for percent in window)
                full = [best[p][0][-1] if len(best[p][0]) == negatives else -np.inf for p in own]
                enough = np.array(full)[:, None]

                def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    return ((100 * high >= floor) & (100 * low <= ceiling) & (high >= enough)).any(axis=0)

                at, scores = block.scores(query, block.labels != labels[k], possible)
                inside = (100 * scores >= floor) & (100 * scores <= ceiling)
                for p, fits in zip(own, inside):
                    if fits.any():
                        joined = np.concatenate([best[p][0], scores[fits]])
                        others = np.concatenate([best[p][1], block.ids[at[fits]]])
                        first = _best(joined, others, negatives)
                        best[p] = joined[first], others[first]
        size = [len(s) for s, _ in best]
        if sum(size):
            which = np.repeat(np.arange(len(size)), size)
            scores, others = (np.concatenate(side) for side in zip(*best))
            columns = pair_anchor[which], pair_other[which], pair_score[which], others, scores
            yield pa.record_batch([pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "other_id", "score"])

    found = rows.mapInArrow(mine, "anchor_id long, positive_id long, positive_score double, other_id long, score double")
    return top(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
