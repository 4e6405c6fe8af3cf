"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from billwise.llm import negatives
from billwise.llm.negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def all_pairs(rows, is_anchor, positives=5, hard=3, window=(50, 95)):
    sound = {}
    for i, label, vector, _ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            sound[i] = min(sound.get(i, (label, vector)), (label, vector))
    wanted = []
    for anchor in filter(is_anchor, sound):
        label, vector = sound[anchor]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in sound.items() if i != anchor)
        for score, positive in [r for r in ranked if sound[r[1]][0] == label][:positives]:
            fits = [r for r in ranked if sound[r[1]][0] != label and window[0] * -score <= 100 * -r[0] <= window[1] * -score]
            wanted += [(anchor, positive, k, i, -score, -s) for k, (s, i) in enumerate(fits[:hard], 1)]
    return sorted(wanted)


def invented_vectors(n, dims, seed):
    """Whole-number vectors around a few centres, many with equal scores, and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-9, 10, (6, dims))
    rows = [(i, int(i % 4), [float(x) for x in centres[i % 6] + rng.integers(-1, 2, dims)], "x") for i in range(n)]
    odd = [(n, None, [1.0] * dims), (n + 1, 1, None), (n + 2, 1, [None] * dims), (n + 3, 1, [math.inf] * dims), (None, 1, [1.0] * dims)]
    odd += [(n + 4, 1, [math.nan] * dims), (n + 5, 1, []), (n + 6, 1, [3.0]), (4, 0, [9.0] * dims), (n + 7, 9, [5.0] * dims)]
    return rows + rows[:20] + [(*row, None) for row in odd]


def test_negatives_of_all_pairs(spark):
    rows = invented_vectors(400, 20, seed=1)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 9 == 0).collect()))
    assert found and found == all_pairs(rows, lambda i: i % 9 == 0)


def test_small_blocks_and_groups_find_the_same(spark, monkeypatch):
    rows = invented_vectors(200, 40, seed=2)
    vectors = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(negatives, "GROUP_VALUES", 400)
    found = sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 5 == 0, positives=2, negatives=4, window=(20, 90)).collect()))
    assert found and found == all_pairs(rows, lambda i: i % 5 == 0, 2, 4, (20, 90))


def test_candidates_leave_before_all_dimensions_are_read():
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(50, 64)) + 4, rng.normal(size=(5000, 64)) - 4])
    block = negatives.Block(np.arange(5050), np.zeros(5050, np.int64), vectors)
    left = []

    def possible(low, high):
        assert ((low <= high + 1e-9)).all()
        left.append(len(low))
        return high >= 500

    at, scores = block.scores(np.full(64, 4.0), np.ones(5050, bool), possible)
    assert np.array_equal(at, np.flatnonzero(vectors @ np.full(64, 4.0) >= 500)) and np.allclose(scores, vectors[at] @ np.full(64, 4.0))
    assert left[-1] < left[0]


def test_no_anchors_and_no_rows(spark):
    vectors = spark.createDataFrame(invented_vectors(20, 4, seed=4), SCHEMA)
    assert hard_negatives(vectors, F.lit(False)).count() == 0
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
