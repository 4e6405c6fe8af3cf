"""Jobs that run the corpus operators over a folder of tables.

Each job takes the session and the folder, which holds one Parquet table per
name: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text). Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from billwise.llm.chats import formatted_chats
from billwise.llm.exact import exact_groups
from billwise.llm.languages import LanguageModel
from billwise.llm.mixing import mixed
from billwise.llm.near import near_groups
from billwise.llm.packing import packed
from billwise.llm.quality import judged_quality
from billwise.llm.repeats import collapsed_runs
from billwise.llm.scoring import scored_texts
from billwise.llm.token_counts import token_counts
from billwise.llm.tokens import tokenizer_file
from billwise.llm.toxicity import ToxicityModel
from billwise.llm.urls import ALLOW, BLOCK, UrlRule, judged_urls, with_rules
from billwise.sinks.tables import fresh_run_folder

BYTE_TOKENIZER, WORD_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json"
WINDOW = 2048
#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = [
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
]
#: The classifier learns from at most so many addresses.
LABELLED_URLS = 20_000
#: The toxicity classifier learns from at most so many texts, and calls a text toxic from this score on.
LABELLED_TEXTS, TOXIC = 20_000, 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(id_col: str, parts: int, part: int) -> Column:
    """True for the documents in one of ``parts`` equal parts of the corpus, dealt by id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def source_weights(docs: DataFrame) -> DataFrame:
    """(source, weight) of every source of ``docs``, one row each, null being the last."""
    names = docs.select("source").distinct()
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.select("source", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int")).alias("weight"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every logged conversation that no longer one begins with."""
    return formatted_chats(table(spark, folder, "conversations"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 2,048."""
    _, tokenizer = tokenizer_file(BYTE_TOKENIZER)
    return packed(table(spark, folder, "documents"), tokenizer, WINDOW)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    docs = table(spark, folder, "documents").withColumn("training", ~held_out("doc_id", 7, 2))
    scores = scored_texts(docs.select("doc_id", "text", "training"), "training")
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *scores.columns[2:])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, half as large again as the corpus."""
    docs = table(spark, folder, "documents")
    return mixed(docs, source_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a known one."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out("doc_id", 3, 1).alias("held_out"))
    model = LanguageModel(docs.where("not held_out and lang is not null and text is not null"))
    found = model.predict(docs.select(F.col("doc_id").alias("id"), "text")).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds one window. Each run starts a cache of its own."""
    cache = fresh_run_folder(spark, "corpus", "token-counts")
    counts = token_counts(table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > WINDOW)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_groups(table(spark, folder, "documents"), size=4, percent=80)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z."""
    return exact_groups(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by rule or by what the classifier learned from pages that a rule decides."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    labelled = with_rules(pages, URL_RULES).where("rule is not null").select("url", F.col("rule_verdict").alias("verdict"))
    sample = labelled.distinct().orderBy(F.xxhash64("url"), "url").limit(LABELLED_URLS)
    return judged_urls(pages, URL_RULES, sample)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged_quality(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from a sample of three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out("doc_id", 4, 2) & F.col("toxic").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
    model = ToxicityModel(docs.join(F.broadcast(sample), "doc_id").select("text", "toxic"))
    scores = model.score(docs.select(F.col("doc_id").alias("id"), "text"))
    return scores.select(
        F.col("id").alias("doc_id"),
        held_out("id", 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Digests of the periodic runs of every document of ``docs`` (doc_id, text) and of its text without them.

    The run shown is the one with the most periods; ties go to the first, then to the shorter period.
    """
    found = collapsed_runs(docs)
    more = F.aggregate(
        F.col("runs"),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("top", more).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
