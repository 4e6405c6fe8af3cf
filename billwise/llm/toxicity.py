"""Toxicity scores from a linear classifier on character n-grams.

A text is the set of its runs of four and five bytes, hashed. Each feature counts
with the logarithm of how much more often toxic texts have it than others, the ratio
that naive Bayes would use; a logistic regression on these values learns what to
keep of them. Most weights end up as zero, so a text is scored by a few of its runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.frames import staged
from billwise.llm.words import _LOWER, text_bytes, text_slices
from billwise.session import ship_package

FEATURE_BITS = 18
RUNS = (4, 5)
#: Pieces of text this small stay in a core's cache.
SLICE_BYTES = 60_000
#: Features of fewer texts, or those nearly as frequent in both kinds, are not learned from.
RAREST, TELLING = 5, 0.5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of runs the hashed feature at every byte of all texts in a row, and the row it lies in, -1 past a text's last run."""
    raw, bounds = text_bytes(texts)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(raw))
    low = np.zeros(len(raw) + max(RUNS), np.uint64)
    low[: len(raw)] = _LOWER[raw]
    joined = np.zeros(len(raw), np.uint64)
    for k in range(max(RUNS)):
        joined |= low[k : k + len(raw)] << np.uint64(8 * k)
        if k + 1 in RUNS:
            hashed = (joined + np.uint64(k)) * _ODD >> np.uint64(64 - FEATURE_BITS)
            yield hashed.astype(np.int64), np.where(left > k, rows, -1)


def _present(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every feature that a text has, each once, by row; only ``wanted`` ones if given."""
    found = []
    for features, rows in _features(texts):
        use = rows >= 0 if wanted is None else (rows >= 0) & wanted[features]
        found.append(rows[use] << FEATURE_BITS | features[use])
    pairs = np.unique(np.concatenate(found))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


class ToxicityModel:
    """Says how likely a text is to be labelled toxic."""

    def __init__(self, labelled: DataFrame, regularisation: float = 0.001, sparsity: float = 0.3, iterations: int = 60):
        """Learn from ``labelled`` (text, toxic), toxic being 0 or 1; rows with a null are left out.

        The caller bounds the number of texts. With one label only, that is always the answer; without texts, 0.
        """
        ship_package(labelled.sparkSession)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, n_bytes=SLICE_BYTES):
                rows, features = _present(batch.column("text"))
                cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(features.astype(np.int32)))
                yield pa.record_batch([batch.column("label"), lists], ["label", "features"])

        known = labelled.select(F.col("toxic").cast("double").alias("label"), "text").dropna()
        texts = staged(known.mapInArrow(read, "label double, features array<int>"))
        n_texts, n_toxic = texts.agg(F.count(F.lit(1)), F.sum("label")).first()
        self.weights, self.offset = np.zeros(1 << FEATURE_BITS), 0.0
        if not n_toxic or n_toxic == n_texts:
            self.offset = 40.0 if n_toxic else -40.0
            return
        seen = texts.select("label", F.explode("features").alias("feature")).groupBy("feature")
        seen = seen.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")).where(F.col("all") >= RAREST).toArrow()
        toxic, every, features = (seen.column(c).to_numpy() for c in ("toxic", "all", "feature"))
        ratios = np.log((toxic + 1) / (n_toxic + 2)) - np.log((every - toxic + 1) / (n_texts - n_toxic + 2))
        telling = np.abs(ratios) >= TELLING
        features, ratios = features[telling], ratios[telling]
        order = np.argsort(features)
        features, ratios = features[order], ratios[order]

        def scaled(own):
            at = np.flatnonzero(np.isin(features, own, assume_unique=True))
            return Vectors.sparse(len(features), at, ratios[at])

        learner = LogisticRegression(
            maxIter=iterations, tol=1e-5, regParam=regularisation, elasticNetParam=sparsity, standardization=False, featuresCol="scaled"
        )
        examples = staged(texts.select("label", F.udf(scaled, VectorUDT())("features").alias("scaled")))
        model = learner.fit(examples)
        self.weights[features], self.offset = model.coefficients.toArray() * ratios, float(model.intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """(id, score) for every row of ``docs`` (id, text), 0 to 1.

        Null counts as empty; repeated rows are scored each.
        """
        weights, offset, used = self.weights, self.offset, self.weights != 0

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, n_bytes=SLICE_BYTES):
                rows, features = _present(batch.column("text"), used)
                odds = offset + np.bincount(rows, weights[features], batch.num_rows)
                yield pa.record_batch([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(odds, -40, 40))))], ["id", "score"])

        return docs.select("id", "text").mapInArrow(judge, f"id {docs.schema['id'].dataType.simpleString()}, score double")
