"""The toxicity classifier on invented texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from billwise.llm.toxicity import ToxicityModel, _present
from tests.llm.conftest import invented_text


#: Stand-ins for insults, made up for the test.
INSULTS = "grobnik flurtz zwackel murkhead".split()


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(8)
    rows = []
    for i in range(700):
        words = invented_text(rng, rng.choice(["en", "de", "fr"]), rng.choice([10, 80, 300])).split(" ")
        if toxic := i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(toxic), "x"))
    return rows


def test_held_out_insults_are_found(spark, examples):
    docs = spark.createDataFrame(examples, "id long, text string, toxic int, score string")
    model = ToxicityModel(docs.where("id % 3 > 0").select("text", "toxic"))
    scores = {r["id"]: r["score"] for r in model.score(docs.where("id % 3 = 0")).collect()}
    toxic, clean = ([scores[i] for i, _, label, _ in examples if i % 3 == 0 and label == wanted] for wanted in (1, 0))
    assert np.mean(np.array(toxic) >= 0.3) > 0.95 and np.mean(np.array(clean) >= 0.3) < 0.03
    odd = [(1, None), (2, ""), (None, "a"), (4, "GROBNIK flurtz"), (4, "GROBNIK flurtz"), (5, "the and ing " * 40_000 + "zwackel grobnik flurtz")]
    judged = [(r["id"], r["score"]) for r in model.score(spark.createDataFrame(odd, "id long, text string")).collect()]
    by_id = dict(judged)
    assert len(judged) == 6 and all(0 <= s <= 1 for _, s in judged)
    assert by_id[1] == by_id[2] == by_id[None] < 0.3 < min(by_id[4], by_id[5])


def test_nothing_or_one_label_to_learn_from(spark):
    texts = spark.createDataFrame([("a b c", 1), (None, 0), ("x", None)], "text string, toxic int")
    docs = spark.createDataFrame([(1, "a b c")], "id long, text string")
    assert ToxicityModel(texts).score(docs).first()["score"] > 0.99
    assert ToxicityModel(texts.limit(0)).score(docs).first()["score"] < 0.01


def test_features_do_not_cross_texts():
    alone = [_present(pa.array([t]))[1].tolist() for t in ("abcdefg", "hij", None, "klmnop")]
    rows, features = _present(pa.array(["abcdefg", "hij", None, "klmnop"]))
    assert [features[rows == k].tolist() for k in range(4)] == alone
    assert [len(a) for a in alone] == [7, 0, 0, 5]
