"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit, on hashed runs of
three bytes, predicts the bit for a text; the language whose codeword loses
least, summed over all bits, is chosen. A text whose best language has less than
half of the evidence is marked ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.words import _LOWER, text_bytes, text_slices
from billwise.session import ship_package

FEATURES = 1 << 15
UNDETERMINED = "und"
SHARPNESS = 4.0
CLOSE = 0.5


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of -1 and 1, one row each.

    Up to seven languages get every way to split them in two; more get random
    splits, ten for every bit that a plain numbering would need.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 7:
        splits = range(1, 2 ** (n - 1))
        return np.array([[1 if s >> row & 1 else -1 for s in splits] for row in range(n)], float)
    rng = np.random.default_rng(n)
    while True:
        code = rng.choice([-1.0, 1.0], (n, 10 * ceil(log2(n))))
        if len(np.unique(code, axis=0)) == n and (np.abs(code.sum(axis=0)) < n).all():
            return code


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts in a row, one per byte, and where each text begins.

    The last two bytes of a text begin no feature and get one past the last.
    """
    raw, bounds = text_bytes(texts)
    low = np.zeros(len(raw) + 2, np.uint32)
    low[: len(raw)] = _LOWER[raw]
    joined = low[:-2] + (low[1:-1] << np.uint32(8)) + (low[2:] << np.uint32(16))
    grams = ((joined * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)
    for back in (1, 2):
        ends = bounds[1:] - back
        grams[ends[ends >= bounds[:-1]]] = FEATURES
    return grams, bounds


def ngram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, feature, n) over all texts of ``labelled`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            langs = batch.column("lang").to_pylist()
            grams, bounds = _ngrams(batch.column("text"))
            which = np.repeat(np.arange(len(langs)), np.diff(bounds))
            names = sorted(set(langs))
            index = np.array([names.index(lang) for lang in langs])[which]
            table = np.bincount(index * (FEATURES + 1) + grams, minlength=len(names) * (FEATURES + 1))
            for lang, row in zip(names, table.reshape(len(names), -1)[:, :FEATURES]):
                total[lang] = total[lang] + row if lang in total else row.copy()
        for lang, row in total.items():
            at = np.flatnonzero(row)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(row[at])], ["lang", "feature", "n"])

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, feature long, n long")
    return counted.groupBy("lang", "feature").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Bit classifiers and codewords of the languages seen in training.

    Training reads every labelled text, but only its feature counts per
    language reach the driver, 32,768 numbers for each language.
    """

    def __init__(self, labelled: DataFrame):
        """Learn from ``labelled`` (lang, text) without null languages."""
        ship_package(labelled.sparkSession)
        counts = ngram_counts(labelled).toArrow()
        names = counts.column("lang").to_pylist()
        self.languages = sorted(set(names))
        table = np.zeros((len(self.languages), FEATURES))
        rows = np.array([self.languages.index(n) for n in names], np.int64)
        table[rows, counts.column("feature").to_numpy()] = counts.column("n").to_numpy()
        self.code = codewords(len(self.languages))
        share = (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True)
        self.weights = np.zeros((self.code.shape[1], FEATURES + 1), np.float32)
        if len(self.languages) > 1:
            for bit, split in enumerate(self.code.T):
                self.weights[bit, :FEATURES] = np.log(share[split > 0].mean(axis=0) / share[split < 0].mean(axis=0))
        # What a bit classifier says on average about the texts of either side makes the bits comparable.
        usual = np.abs((share @ self.weights[:, :FEATURES].T)).mean(axis=0) if self.languages else np.ones(1)
        self.weights /= np.maximum(usual, 1e-6)[:, None]

    def losses(self, texts: pa.Array) -> np.ndarray:
        """Mean loss over all bits of every language's codeword, a row per text."""
        grams, bounds = _ngrams(texts)
        n = np.maximum(np.diff(bounds) - 2, 1)
        full = np.flatnonzero(np.diff(bounds))
        said = np.zeros((len(n), len(self.weights)))
        if len(full):
            for bit, weights in enumerate(self.weights):
                said[full, bit] = np.add.reduceat(weights[grams], bounds[full], dtype=np.float64) / n[full]
        return np.log1p(np.exp(-np.clip(said, -20, 20)[:, None, :] * self.code)).mean(axis=2)

    def predict(self, docs: DataFrame) -> DataFrame:
        """(id, lang_pred, score, ambiguous) for every row of ``docs`` (id, text).

        ``score`` is the chosen language's share of the evidence, 0 to 1. A text
        that is null or has no letter is ``und`` with score 0, as is every text
        when nothing was learned.
        """

        def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                loss = self.losses(batch.column("text"))
                best = loss.argmin(axis=1)
                odds = np.exp(-SHARPNESS * (loss - loss.min(axis=1, keepdims=True)))
                score = 1 / odds.sum(axis=1)
                names = pa.array(self.languages, pa.string()).take(pa.array(best))
                yield pa.record_batch([batch.column("id"), names, pa.array(score)], ["id", "lang_pred", "score"])

        judged = docs.select("id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
        kind = docs.schema["id"].dataType.simpleString()
        if not self.languages:
            return judged.select("id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
        schema = f"id {kind}, lang_pred string, score double"
        known = judged.where("text is not null").mapInArrow(decide, schema).withColumn("ambiguous", F.col("score") < CLOSE)
        unknown = judged.where("text is null").select("id", F.lit(UNDETERMINED), F.lit(0.0), F.lit(False))
        return known.union(unknown)
