"""Small corpora, invented for these tests, with the odd rows that real ones have."""

from __future__ import annotations

import random

import pytest

LETTERS = {"en": "the and ing tion er on re at".split(), "de": "der und ein sch ung ver heit ä".split(), "fr": "le et tion é ou ment eau è".split()}


def invented_text(rng: random.Random, lang: str, words: int) -> str:
    """Words of random syllables; the lines and texts mean nothing."""
    made = ["".join(rng.choices(LETTERS[lang], k=rng.randint(1, 4))) for _ in range(words)]
    return "".join(w + rng.choices([" ", ". ", "\n", "  "], [30, 3, 1, 1])[0] for w in made).strip()


def invented_documents() -> list[tuple]:
    """(doc_id, text, lang, source): copies, near copies and odd rows among plain ones."""
    rng = random.Random(5)
    rows = [(i, invented_text(rng, lang := rng.choice(sorted(LETTERS)), rng.choice([3, 40, 200, 900])), lang, f"s{i % 4}") for i in range(120)]
    for i in range(120, 160):
        text, lang = rows[i % 7 + 20][1:3]
        words = text.split(" ")
        for _ in range(i % 5 * len(words) // 60):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words).upper() if i % 11 == 0 else " ".join(words), lang, "s0"))
    odd = ["", None, " \t\n", "a", "A", "É", "é", "one two three", "ONE two\tthree", "<|endoftext|> x", "日本語 テスト", "%% 12 ##", "x" * 9000]
    odd += ["same line here\n" * 30, "word " * 3000, "\x1c a\x1cb \x85 c\u2003d", "it's we'll  don't\r\n\r\nend ", "a\u0301 \u0130 \U0001f600"]
    rows += [(200 + i, text, None if i % 3 else "en", None) for i, text in enumerate(odd)]
    return rows


SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def documents():
    return invented_documents()


@pytest.fixture(scope="session")
def docs(spark, documents):
    return spark.createDataFrame(documents, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
