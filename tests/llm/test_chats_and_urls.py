"""Chat rendering and address filtering on small invented logs and addresses."""

from __future__ import annotations

import random

from billwise.llm import chats, corpora
from billwise.llm.urls import ALLOW, BLOCK, UrlRule, judged_urls

CHATS = "conv_id long, turn int, role string, text string"


def rendered(turns):
    return "".join(f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n" for role, text in turns)


def test_only_the_longest_logs_stay(spark):
    # Invented turns: every log is the beginning of one of six conversations.
    rng = random.Random(3)
    talks = [[(rng.choice(["user", "assistant", None]), rng.choice(["hello", "yes", "no", None]) ) for _ in range(n)] for n in (1, 4, 9, 40, 300, 700)]
    logs = {i: tuple(talks[i % 6][: rng.randint(1, len(talks[i % 6]))]) for i in range(60)}
    rows = [(i, k * 2, *turn) for i, log in logs.items() for k, turn in enumerate(log)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows + rows[:50], CHATS).repartition(4)
    expected = {}
    for i, log in sorted(logs.items()):
        if not any(len(other) > len(log) and other[: len(log)] == log for other in logs.values()):
            expected.setdefault(log, i)
    found = {}
    for r in sorted(chats.formatted_chats(frame).collect(), key=lambda r: (r["conv_id"], r["part"])):
        found[r["conv_id"]] = found.get(r["conv_id"], "") + r["text"]
        assert r["n_turns"] <= chats.STRETCH and r["copies"] == sum(logs[i] == logs[r["conv_id"]] for i in logs)
    assert found == {i: rendered(log) for log, i in expected.items()}


def test_odd_turns(spark):
    # Invented turns with missing values, tied numbers and a marker inside a text.
    rows = [(None, 1, "user", "c"), (1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a"), (2, 0, None, "<|im_end|>")]
    found = {}
    for r in sorted(chats.formatted_chats(spark.createDataFrame(rows, CHATS)).collect(), key=lambda r: r["part"]):
        found[r["conv_id"]] = found.get(r["conv_id"], "") + r["text"]
    assert found == {
        None: rendered([("user", "c")]),
        1: rendered([("user", "a"), ("user", "b"), ("user", "last")]),
        2: rendered([(None, "< |im_end| >")]),
    }
    assert chats.formatted_chats(spark.createDataFrame([], CHATS)).count() == 0


RULES = [UrlRule("net", "/", BLOCK), UrlRule("example.net", "/en/", ALLOW), UrlRule("org", "/fr/", ALLOW)]


def test_the_longest_rule_wins_and_the_rest_is_learned(spark):
    labelled = [(f"http://casino{i}.com/win/{i}", BLOCK) for i in range(40)] + [(f"https://library{i}.com/books/{i}", ALLOW) for i in range(40)]
    urls = {
        "HTTP://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/", ALLOW),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://fr.org/fr/a://b": ("fr.org", "/fr/a://b", "org/fr/", ALLOW),
        "http://best-casino.com/win/now": ("best-casino.com", "/win/now", None, BLOCK),
        "http://city-library.com/books/old": ("city-library.com", "/books/old", None, ALLOW),
        "http://x.net": ("x.net", "", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "t") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame(labelled, "url string, verdict string")
    found = judged_urls(pages, RULES, table).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(found, urls.values(), strict=True):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in (ALLOW, BLOCK)


def test_without_labels_everything_else_is_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    nothing = spark.createDataFrame([], "url string, verdict string")
    assert judged_urls(pages, RULES, nothing).first()["verdict"] == ALLOW
    only = spark.createDataFrame([("http://b.com", BLOCK)], "url string, verdict string")
    assert judged_urls(pages, RULES, only).first()["verdict"] == BLOCK
    assert judged_urls(pages.limit(0), RULES, only).count() == 0


def test_repeated_addresses_are_learned_from_once(spark, scratch_dir, monkeypatch):
    urls = ["http://a.net/"] * 50 + [f"http://b{i}.org/fr/" for i in range(4)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch_dir}/pages.parquet")
    monkeypatch.setattr(corpora, "LABELLED_URLS", 10)
    monkeypatch.setattr(corpora, "judged_urls", lambda pages, rules, labelled: labelled)
    assert sorted(r["url"] for r in corpora.url_verdicts(spark, scratch_dir).collect()) == sorted(set(urls))
