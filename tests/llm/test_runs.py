"""Periodic runs against a version that tries every period."""

from __future__ import annotations

import numpy as np
import pytest

from billwise.llm.repeats import collapsed_runs, periodic_runs
from billwise.llm.words import mix


def plain_runs(words, shortest, times):
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(shortest, times * q):
                found.setdefault((start, i + q - start), q)
    return sorted((start, q, length) for (start, length), q in found.items())


@pytest.mark.parametrize("shortest,times", [(24, 3), (5, 3), (2, 4), (40, 3)])
def test_runs_of_random_texts(shortest, times):
    rng = np.random.default_rng(shortest)
    for _ in range(150):
        texts = []
        for n in rng.integers(0, 160, rng.integers(1, 6)):
            text = rng.integers(0, rng.integers(1, 5), n)
            if n > 10:  # from some word on, repeat the same few
                a = rng.integers(0, n - 4)
                p = rng.integers(1, (n - a) // 3 + 1)
                text = np.where(np.arange(n) >= a, text[a + (np.arange(n) - a) % p], text)
            texts.append(text)
        words = mix(np.concatenate(texts).astype(np.uint64) + np.uint64(1))
        splits = np.cumsum([0, *map(len, texts)])
        found = [[] for _ in texts]
        for text, start, length, period in zip(*periodic_runs(words, splits, shortest, times)):
            found[text].append((start, period, length))
        assert found == [plain_runs(t.tolist(), shortest, times) for t in texts]


def test_odd_texts(spark):
    long_text = "a b c " * 60_000
    rows = [
        (1, None, 0),
        (2, "", 0),
        (3, " \t\n", 0),
        (None, "x " * 24, 0),
        (4, "X x " * 12 + "end", 0),
        (4, "X x " * 12 + "end", 0),
        (5, "x " * 23, 0),
        (6, long_text, 0),
        (7, "é ü " * 30, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapsed_runs(docs).collect())
    assert found == [
        (0, [(0, 24, 1)], "x"),
        (1, [], ""),
        (2, [], ""),
        (3, [], ""),
        (4, [(0, 24, 2)], "X x end"),
        (4, [(0, 24, 2)], "X x end"),
        (5, [], " ".join("x" * 23)),
        (6, [(0, 180_000, 3)], "a b c"),
        (7, [(0, 30, 1)], "é ü"),
    ]
    assert collapsed_runs(docs.limit(0)).count() == 0
