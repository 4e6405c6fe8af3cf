"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables. Its result is written to the session's shared folder and read
again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.corpora import BYTE_TOKENIZER, WINDOW, source_weights, table
from billwise.llm.exact import exact_groups
from billwise.llm.frames import staged
from billwise.llm.languages import UNDETERMINED, LanguageModel
from billwise.llm.mixing import mixed
from billwise.llm.near import near_groups
from billwise.llm.packing import packed
from billwise.llm.tokens import tokenizer_file
from billwise.sinks.tables import fresh_run_folder


#: One text in so many is kept from training, to learn below which score languages are unsure.
HELD_OUT = 3
#: By so many the wrong answers below a score must exceed the right ones; fewer may be chance.
MARGIN = 2


def _unused(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame, *first: Column) -> tuple[DataFrame, str]:
    """``docs``, as read from its files, with a unique key that sorts by ``first`` and then by place; and the key's name."""
    key = _unused("row", docs)
    place = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
    return docs.select("*", F.struct(*first, *place).alias(key)), key


def _without(keyed: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``keyed`` but for the rows in ``dropped``, without the key."""
    return keyed.join(dropped.select(key), key, "left_anti").drop(key)


def _unsure_below(judged: DataFrame) -> float:
    """The score below which to reject the languages found in ``judged`` (lang, lang_pred, score).

    Rejecting there takes out the most wrong answers for the right ones that go with them; 0 where none is worth it.
    """
    wrong = F.when(F.col("lang") == F.col("lang_pred"), -1).otherwise(1)
    steps = judged.groupBy(F.floor(F.col("score") * 1000).alias("step")).agg(F.sum(wrong).alias("wrong"))
    below, balance, best = 0, 0, MARGIN - 1
    for step, more in sorted(map(tuple, steps.collect())):
        balance += more
        if balance > best:
            below, best = step + 1, balance
    return below / 1000


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays ambiguous, whether they name one or not.

    What counts as ambiguous follows from how well labelled texts are recognised that the model has not learned from.
    """
    held_out = F.coalesce(F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0, F.lit(False))
    model = LanguageModel(docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text"))
    keyed, key = _keyed(docs)
    known = F.struct(F.col(key).alias("row"), F.when(held_out, F.col("lang")).alias("lang"))
    found = model.predict(keyed.select(known.alias("id"), "text"))
    found = staged(found.select(F.col("id.row").alias(key), "id.lang", "lang_pred", "score"))
    undetermined = F.col("lang_pred") == UNDETERMINED
    unsure = _unsure_below(found.where(~undetermined & F.col("lang").isNotNull()))
    return _without(keyed, key, found.where(undetermined | (F.col("score") < unsure)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of those with equal texts, that with the largest id."""
    keyed, key = _keyed(docs, F.col("doc_id"))
    return _without(keyed, key, exact_groups(keyed, id_col=key).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares four fifths of its five-word shingles, one with an id if there is any."""
    keyed, key = _keyed(docs, F.col("doc_id").isNull().alias("nameless"), F.col("doc_id"))
    return _without(keyed, key, near_groups(keyed, size=5, percent=80, id_col=key).where("not kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target; a row comes back as often as the mix takes it, at most twice."""
    keyed, key = _keyed(docs, F.col("doc_id"))
    taken = mixed(keyed, source_weights(docs), id_col=key, queue_by=("doc_id", "text")).where("times > 0")
    times = _unused("times", keyed)
    repeated = keyed.join(taken.select(key, F.col("times").alias(times)), key)
    return repeated.withColumn(times, F.explode(F.sequence(F.lit(1).cast("long"), times))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token in a sequence of at most 2,048."""
    return packed(docs, tokenizer_file(BYTE_TOKENIZER)[1], WINDOW)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``, after all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_run_folder(spark, "pipeline", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
