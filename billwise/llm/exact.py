"""Exact duplicates found from lists of content-defined chunks.

Texts are cut where their own content says so: a chunk ends with the first
sentence end or line break after 256 characters, and after 4,096 at the latest.
Each distinct chunk is moved once, to check that its 64-bit identifier stands
for one text only. Documents are then compared by their ordered lists of
identifiers, so long documents are never moved whole or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.frames import lowered, same, staged

CHUNK = r"(?s).{256,4096}?[.!?\n]|.{1,4096}"


def disputed_identifiers(chunks: DataFrame) -> DataFrame:
    """Identifiers that stand for more than one chunk text; ``chunks`` holds (chunk_id, chunk)."""
    return chunks.distinct().groupBy("chunk_id").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("chunk_id")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of equal texts.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of a group the row with the largest id stays. Rows that share
    both id and text are one document and share its fate; a null id stays only
    where no row of the group has an id. Returns (id, keep_id, group_size, kept, text_sha256).
    """
    texts = docs.select(F.col(id_col).alias("id"), lowered(F.col(text_col)).alias("text"))
    cut = texts.withColumn("chunks", F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)))
    chunks = cut.select(F.explode("chunks").alias("chunk")).select(F.xxhash64("chunk").alias("chunk_id"), "chunk")
    recipes = staged(
        cut.select(
            "id",
            F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe"),
            F.sha2("text", 256).alias("text_sha256"),
        )
    )
    shared = recipes.groupBy("recipe").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    unsure = (
        shared.select("recipe", F.explode("recipe").alias("chunk_id"))
        .join(disputed_identifiers(chunks), "chunk_id", "left_semi")
        .select("recipe", F.lit(True).alias("unsure"))
        .distinct()
    )
    keyed = recipes.join(unsure, "recipe", "left").select(
        "id", "recipe", "text_sha256", F.when(F.col("unsure"), F.col("text_sha256")).alias("tie")
    )
    groups = keyed.groupBy("recipe", "tie").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return keyed.join(groups, same(keyed, groups, ["recipe", "tie"])).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
