"""Operators on documents against plain Python versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billwise.llm import exact, mixing, near, packing, quality, scoring, token_counts, tokens
from billwise.llm.languages import LanguageModel, codewords
from tests.llm.conftest import SCHEMA

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def test_exact_groups_match_plain_grouping(docs, documents):
    groups = {}
    for i, text, *_ in documents:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    found = by_id(exact.exact_groups(docs))
    assert len(found) == len(documents)
    for text, ids in groups.items():
        for i in ids:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), i == max(ids))
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_an_identifier_of_two_chunks_is_disputed(spark):
    chunks = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c")], "chunk_id long, chunk string")
    assert [r[0] for r in exact.disputed_identifiers(chunks).collect()] == [2]


def test_null_and_repeated_ids_of_equal_texts(spark):
    rows = spark.createDataFrame([(None, "x"), (None, "x"), (3, "X"), (3, "x"), (None, "alone")], "doc_id long, text string")
    kept = sorted((str(r["doc_id"]), r["kept"], r["group_size"]) for r in exact.exact_groups(rows).collect())
    assert kept == [("3", True, 4), ("3", True, 4), ("None", False, 4), ("None", False, 4), ("None", True, 1)]


def shingle_set(text, size):
    words = words_of(text)
    if len(words) < size:
        return {tuple(words)} - {()}
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


@pytest.mark.parametrize("size", [4, 5])
def test_near_groups_match_all_pairs(docs, documents, size):
    sets = {i: shingle_set(text, size) for i, text, *_ in documents}
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    found = by_id(near.near_groups(docs, size=size))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(s), root(i), root(i) == i) for i, s in sets.items()
    }
    assert len({root(i) for i in sets}) < len(sets) - 20


def test_a_similar_pair_is_found_in_a_family_of_less_similar_texts(spark):
    # Invented forms: 48 words that all share and 18 fields with one of four words each. Forms agree in ten fields
    # at most and are up to 78 % alike; only the last agrees with another in twelve and is 83 % alike.
    rng = np.random.default_rng(4)
    forms = rng.integers(0, 4, (1, 18))
    while len(forms) < 801:
        form = rng.integers(0, 4, 18)
        if len(forms) == 800:
            form[:12], form[12:] = forms[455, :12], (forms[455, 12:] + rng.integers(1, 4, 6)) % 4
        agree = (forms == form).sum(axis=1)
        if (agree > 10).sum() == (len(forms) == 800):
            forms = np.vstack([forms, form])
    shared = " ".join(f"shared{k}" for k in range(48))
    rows = [(i, " ".join([shared, *(f"field{k}is{v}" for k, v in enumerate(form))])) for i, form in enumerate(forms.tolist())]
    found = by_id(near.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=1))
    assert {i: r["component_id"] for i, r in found.items() if r["component_id"] != i} == {800: 455}


def test_long_chains_become_one_component(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1002), (2000, 2000)]
    found = by_id(near.linked_components(spark.createDataFrame(links, "a long, b long")), "id")
    assert {r["component"] for i, r in found.items() if i <= 300} == {0}
    assert len(found) == 304 and {found[i]["component"] for i in (1000, 1001, 1002)} == {1000}


def test_sequential_comparison_keeps_similar_pairs():
    fewest = near.fewest_matches(80, 1e-4)
    assert all(n * 0.4 < least < n * 0.8 for n, least in fewest.items())
    rng = np.random.default_rng(0)
    matches = np.cumsum(rng.random((20_000, near.HASHES)) < 0.8, axis=1)
    lost = np.any([matches[:, n - 1] < least for n, least in fewest.items()], axis=0)
    assert lost.mean() < 0.005


@pytest.fixture(scope="module")
def byte_tokenizer():
    return tokens.tokenizer_file("byte_bpe_50k.json")


def test_packing_places_every_token_once(docs, documents, byte_tokenizer):
    library = Tokenizer.from_buffer(byte_tokenizer[1])
    rows = packing.packed(docs, byte_tokenizer[1], window=256, with_ids=True).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        before = whole.setdefault(r["doc_id"], [])
        assert r["start"] == len(before) and r["length"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        before += r["ids"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text, *_ in documents:
        assert whole[i] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    assert all(r["doc_tokens"] == len(whole[r["doc_id"]]) for r in rows)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.01 * sum(map(len, whole.values())) / 256


def test_closest_fill_is_the_best_sum():
    rng = np.random.default_rng(1)
    for _ in range(60):
        left = {int(n): int(rng.integers(1, 4)) for n in rng.integers(1, 40, 5)}
        sums = {0}
        for length, n in left.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.closest_fill(left, sorted(left), 60)
        assert all(n <= left[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= 60)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_match_the_library(docs, documents, name, scratch_dir):
    file = tokens.tokenizer_file(name)
    found = by_id(token_counts.token_counts(docs, file, scratch_dir + "/cache"))
    if name.endswith(".model"):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=file[1]).encode
    else:
        library = lambda text: Tokenizer.from_buffer(file[1]).encode(text, add_special_tokens=False).ids
    assert {i: tuple(r)[1:] for i, r in found.items()} == {
        i: (len((text or "").encode()), len(library(text or ""))) for i, text, *_ in documents
    }


def test_the_cache_is_used_and_extended(spark, docs, scratch_dir):
    file, cache = tokens.tokenizer_file("word_bpe_49k.json"), scratch_dir + "/cache"
    token_counts.token_counts(docs.where("doc_id < 100"), file, cache).count()
    first = token_counts.read_cache(spark, cache).count()
    token_counts.token_counts(docs, file, cache).count()
    stored = token_counts.read_cache(spark, cache)
    assert first < stored.count() == stored.select("content_digest").distinct().count()
    token_counts.token_counts(docs, file, cache).count()
    assert token_counts.read_cache(spark, cache).count() == stored.count()


def test_quality_counts_match_plain_counting(docs, documents):
    found = by_id(quality.judged_quality(docs))
    for i, text, *_ in documents:
        words = WORD.findall(text or "")
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (
            len(words),
            sum(map(len, words)),
            sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)),
            len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words),
        )
        assert tuple(found[i])[1:7] == expected, i
        assert not (found[i]["base_failed"] and found[i]["kept"])


def test_rules_are_trusted_as_far_as_they_agree():
    rng = np.random.default_rng(2)
    good = rng.random(20_000) < 0.7
    right = [0.95, 0.9, 0.85, 0.55]
    votes = np.stack([np.where(rng.random(len(good)) < 0.2, -1, np.where(rng.random(len(good)) < r, good, ~good)) for r in right], axis=1)
    prior, added = quality.fitted_log_odds(Counter(map(tuple, votes.tolist())))
    assert abs(1 / (1 + math.exp(-prior)) - 0.7) < 0.05
    assert added[0][1] > added[2][1] > added[3][1] > -0.3
    judged = np.array([prior + sum(a[v] for a, v in zip(added, p)) > 0 for p in votes.tolist()])
    assert (judged == good).mean() > 0.93


def test_scores_know_the_training_texts(docs, documents):
    marked = docs.withColumn("training", F.col("doc_id") % 3 != 0)
    found = by_id(scoring.scored_texts(marked, "training"))
    counts = Counter()
    for i, text, *_ in documents:
        if i % 3:
            counts.update([*words_of(text), None])
    total = sum(counts.values())
    better = 0
    for i, text, *_ in documents:
        said = [*words_of(text), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in said)
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(said), sum(w in counts for w in said), total)
        assert row["base_score"] == pytest.approx(base, rel=1e-9) and row["training"] == bool(i % 3)
        better += row["score"] - base
    assert better > 0


def test_a_filter_of_several_volumes_holds_every_word(docs, documents, monkeypatch):
    marked = docs.withColumn("training", F.col("doc_id") % 3 != 0)
    whole = by_id(scoring.scored_texts(marked, "training"))
    monkeypatch.setattr(scoring, "BITS_PER_ENTRY", 1 << 16)  # as if the corpus were far larger
    made = []
    build = scoring.count_filter
    monkeypatch.setattr(scoring, "count_filter", lambda *a: (made.append(v) or v for v in build(*a)))
    split = by_id(scoring.scored_texts(marked, "training"))
    assert len(made) > 1
    assert {i: r["score"] for i, r in split.items()} == pytest.approx({i: r["score"] for i, r in whole.items()}, rel=1e-3)


def test_the_filter_gives_counts_back():
    rng = np.random.default_rng(3)
    bits = np.zeros(scoring.FILTER_BITS, bool)
    grams, counts = rng.integers(0, 2**63, 50_000, dtype=np.uint64), rng.integers(1, 500, 50_000)
    for level in range(1, 10):
        for places in scoring._positions(grams[counts >= 2 ** (level - 1)], level):
            bits[places] = True
    held = scoring.CountFilter(np.packbits(bits, bitorder="little"))
    found = held.counts(grams)
    assert ((found >= counts / 2) & (found <= counts * 2)).mean() > 0.99
    assert (held.counts(rng.integers(0, 2**63, 50_000, dtype=np.uint64)) > 0).mean() < 0.01


def test_a_full_filter_holds_hardly_anything_else(monkeypatch):
    monkeypatch.setattr(scoring, "SEGMENT_BITS", 14)  # a small filter, filled up
    rng = np.random.default_rng(9)
    size = 1 << (14 + scoring.SEGMENTS)
    bits, grams = np.zeros(size, bool), rng.integers(0, 2**64, size // scoring.BITS_PER_ENTRY, dtype=np.uint64)
    for places in scoring._positions(grams, 1):
        bits[places] = True
    held = scoring.CountFilter(np.packbits(bits, bitorder="little"))
    assert (held.counts(grams) > 0).all()
    assert (held.counts(rng.integers(0, 2**64, 400_000, dtype=np.uint64)) > 0).mean() < 0.001


def test_languages_of_held_out_texts(docs, documents):
    model = LanguageModel(docs.where("doc_id % 2 = 0 and lang is not null and text is not null"))
    found = by_id(model.predict(docs.select(F.col("doc_id").alias("id"), "text")), "id")
    assert len(found) == len(documents)
    tested = [found[i]["lang_pred"] == lang for i, text, lang, _ in documents if i % 2 and i < 160 and len(text) > 80]
    assert sum(tested) / len(tested) > 0.95
    assert all((found[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")) for i, text, *_ in documents)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_codewords_differ_in_many_bits():
    for n in (3, 7, 30, 120):
        code = codewords(n)
        apart = [(code[a] != code[b]).sum() for a in range(n) for b in range(a)]
        assert min(apart) >= code.shape[1] / 5


def fair_targets(sizes, weights, share, copies):
    """Targets by handing out the excess of full sources again and again."""
    budget, full = share * sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        rest = budget - sum(full.values())
        given = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s: copies * sizes[s] for s in free if given[s] > copies * sizes[s]}
        if not over:
            return {**full, **given}
        full |= over


def test_the_mix_meets_its_targets(spark, docs, documents):
    weights = {"s0": 1, "s1": 5, "s2": 2, "s3": 1, None: 3}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    sizes = Counter()
    for _, text, _, source in documents:
        sizes[source] += len(words_of(text))
    expected = fair_targets(sizes, weights, 1.5, 2)
    found = by_id(mixing.mixed(docs, table))
    assert len(found) == len(documents)
    taken = Counter()
    for r in found.values():
        assert r["target"] == pytest.approx(expected[r["source"]]) and r["source_size"] == sizes[r["source"]] and 0 <= r["times"] <= 2
        taken[r["source"]] += r["size"] * r["times"]
    longest = max(len(words_of(d[1])) for d in documents)
    assert all(abs(taken[s] - t) <= longest for s, t in expected.items())
    assert {i: r["times"] for i, r in by_id(mixing.mixed(docs.repartition(7), table)).items()} == {i: r["times"] for i, r in found.items()}


def test_empty_tables_give_empty_results(spark, no_docs, byte_tokenizer, scratch_dir):
    weights = spark.createDataFrame([], "source string, weight int")
    results = [
        exact.exact_groups(no_docs),
        near.near_groups(no_docs),
        packing.packed(no_docs, byte_tokenizer[1]),
        token_counts.token_counts(no_docs, byte_tokenizer, scratch_dir + "/cache"),
        quality.judged_quality(no_docs),
        scoring.scored_texts(no_docs.withColumn("training", F.lit(True)), "training"),
        mixing.mixed(no_docs, weights),
        LanguageModel(no_docs).predict(no_docs.select(F.col("doc_id").alias("id"), "text")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_null_ids_repeated_rows_and_clashing_columns(spark, documents, byte_tokenizer, scratch_dir):
    texts = [d[1] for d in documents[18:24]] * 2
    rows = [(None if i % 3 == 0 else 5, text, None, None, "x", 1, 2) for i, text in enumerate(texts)]
    clashing = spark.createDataFrame(rows, SCHEMA + ", id string, length int, word int")
    weights = spark.createDataFrame([(None, 1)], "source string, weight int")
    n = len(rows)
    assert exact.exact_groups(clashing).count() == near.near_groups(clashing).count() == n
    assert token_counts.token_counts(clashing, byte_tokenizer, scratch_dir + "/cache").count() == n
    assert quality.judged_quality(clashing).count() == n
    assert scoring.scored_texts(clashing.withColumn("training", F.lit(True)), "training").count() == n
    assert packing.packed(clashing, byte_tokenizer[1]).where("start = 0").count() == n
    assert mixing.mixed(clashing, weights).agg(F.sum("rows")).first()[0] == n
