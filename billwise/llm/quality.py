"""Text quality by weak supervision: rules vote, and are trusted as far as they agree.

No rule decides alone. Each votes good or bad or abstains; expectation
maximisation over the counts of all vote patterns estimates how often each rule
is right on good and on bad texts, and a text is kept where it is probably good.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.llm.frames import staged

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!\"'()+,-./:;=?@[\\]^_`{}~0123456789"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RUN = 5
FLOOR = 0.02


def _removed(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over every whole text; null has no words.

    ``n_repeat_words`` counts the words inside runs of five words that occur
    twice or more in the text. Runs are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "id",
        F.transform(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w)).alias("words"),
        F.length(_removed(F.col("text"), SPACES)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_removed(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(_removed(F.col("text"), MARKS))).alias("n_marks"),
        (F.length("text") - F.length(_removed(F.col("text"), CAPITALS))).alias("n_capitals"),
        lines.alias("lines"),
        F.rtrim("text").rlike(r"[.!?\"')\]]\s*$").alias("ends_well"),
    )
    words = F.col("words")
    runs = F.when(
        F.size("words") >= RUN,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - RUN), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(RUN)))
        ),
    )
    rows = rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_marks",
        "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "ends_well",
        runs.alias("runs"),
    )
    placed = F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed)).drop("runs")
    order = F.col("placed")
    twice = F.transform(
        "placed",
        lambda x, i: F.when(
            (x["run"] == F.get(order, i + 1)["run"]) | ((i > 0) & (x["run"] == F.get(order, F.greatest(i - 1, F.lit(0)))["run"])), x["at"]
        ),
    )
    rows = rows.withColumn("starts", F.array_sort(F.filter(twice, lambda at: at.isNotNull()))).drop("placed")
    starts = F.col("starts")
    covered = F.transform("starts", lambda at, i: F.least(F.lit(RUN), F.coalesce(F.get(starts, i + 1) - at, F.lit(RUN))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, n: a + n)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("starts")


def _vote(good: Column, bad: Column) -> Column:
    """1 for good, 0 for bad, -1 to abstain."""
    return F.when(bad, 0).when(good, 1).otherwise(-1)


def rule_votes() -> dict[str, Column]:
    """The votes of all rules on the columns of ``measured``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    mean_length = F.col("word_chars") / words
    symbols, repeats = F.col("n_symbols") / words, F.col("n_repeat_words") / words
    characters = F.greatest(F.col("word_chars"), F.lit(1))
    marks, capitals = F.col("n_marks") / characters, F.col("n_capitals") / characters
    copied = F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "length_vote": _vote(F.col("n_words") >= 30, F.col("n_words") < 10),
        "word_vote": _vote(mean_length.between(3, 12), (mean_length < 2) | (mean_length > 20)),
        "symbol_vote": _vote(symbols <= 0.05, symbols > 0.2),
        "mark_vote": _vote(marks <= 0.06, marks > 0.1),
        "capital_vote": _vote(capitals <= 0.2, capitals > 0.5),
        "line_vote": _vote(copied <= 0.1, copied > 0.3),
        "repeat_vote": _vote(repeats <= 0.05, repeats > 0.2),
        "ending_vote": F.when(F.col("ends_well"), 1).otherwise(-1),
    }


def fitted_log_odds(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> tuple[float, list[dict[int, float]]]:
    """Prior log odds of good, and per rule the log odds that each vote adds.

    ``patterns`` counts the texts with each tuple of votes. Starts from rules
    that are right four times in five; abstentions carry no evidence. Chances
    stay within [0.02, 0.98], so that no rule alone can settle a text.
    """
    total = sum(patterns.values())
    n = len(next(iter(patterns), ()))
    prior, says_good = 0.8, [{True: 0.8, False: 0.2} for _ in range(n)]
    clip = lambda p: min(1 - FLOOR, max(FLOOR, p))

    def odds() -> tuple[float, list[dict[int, float]]]:
        return math.log(prior / (1 - prior)), [
            {1: math.log(s[True] / s[False]), 0: math.log((1 - s[True]) / (1 - s[False])), -1: 0.0} for s in says_good
        ]

    for _ in range(rounds if total else 0):
        base, added = odds()
        good = {p: 1 / (1 + math.exp(-base - sum(a[v] for a, v in zip(added, p)))) for p in patterns}
        before = prior, [dict(s) for s in says_good]
        prior = clip(sum(k * good[p] for p, k in patterns.items()) / total)
        for r, chances in enumerate(says_good):
            for side in (True, False):
                weight = {p: k * (good[p] if side else 1 - good[p]) for p, k in patterns.items() if p[r] >= 0}
                yes = sum(w for p, w in weight.items() if p[r] == 1)
                chances[side] = clip((yes + (0.8 if side else 0.2)) / (sum(weight.values()) + 1))
        if max(abs(prior - before[0]), *(abs(s[k] - b[k]) for s, b in zip(says_good, before[1]) for k in s)) < 1e-9:
            break
    return odds()


def judged_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``good_chance`` and ``kept``.

    A document fails outright with fewer than ten words or with more than a
    fifth of them in repeated runs. All others are kept where the rules make it
    at least as likely good as bad; their trust comes from these others alone,
    since a text that fails anyway would only teach the rules how failures look. An empty table gives an empty result;
    repeated rows are judged alike.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    votes = rule_votes()
    rows = staged(measured(docs, id_col, text_col).withColumns({"base_failed": failed, **votes}))
    counted = rows.where(~F.col("base_failed")).groupBy(*votes).agg(F.count(F.lit(1)).alias("n")).collect()
    prior, added = fitted_log_odds({tuple(r[v] for v in votes): r["n"] for r in counted})
    evidence = F.lit(prior)
    for name, a in zip(votes, added):
        evidence = evidence + F.when(F.col(name) == 1, a.get(1, 0.0)).when(F.col(name) == 0, a.get(0, 0.0)).otherwise(0.0)
    chance = 1 / (1 + F.exp(-evidence))
    return rows.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        chance.alias("good_chance"),
        (~F.col("base_failed") & (chance >= 0.5)).alias("kept"),
    )
