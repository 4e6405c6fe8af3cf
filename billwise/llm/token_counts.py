"""Token counts with a stored cache, so that no text is encoded twice.

The cache is a Parquet folder of (content_digest, tokenizer_digest, n_tokens).
Contents are joined to it by digest; only distinct contents that it lacks are
encoded, once each, and appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm.tokens import ignores_white_space, token_counter
from billwise.operators.graph import checkpointed
from billwise.session import ship_package

CACHE = "content_digest binary, tokenizer_digest string, n_tokens long"
TEXTS_AT_A_TIME = 256


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The cache in ``folder``, empty where nothing has been stored yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CACHE)
    return spark.read.schema(CACHE).parquet(folder)


def token_counts(
    docs: DataFrame, tokenizer: tuple[str, bytes], cache: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: (id, n_bytes, n_tokens).

    ``tokenizer`` is name and content of a tokenizer file; another version of
    the file has counts of its own in the cache. Null counts as empty; repeated
    rows and equal texts share one count. Counts stored twice, because two runs
    met the same text, are harmless.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name, content = tokenizer
    version = hashlib.sha256(content).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    normal = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ") if ignores_white_space(name, content) else text
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(normal, 256)).alias("content_digest"),
        F.xxhash64(F.col(id_col)).alias("pick"),
        text.alias("text"),
    )
    # Digests take a good part of the time, so they are kept for the last join.
    digests = checkpointed(rows.drop("text"))

    def stored() -> DataFrame:
        own = read_cache(spark, cache).where(F.col("tokenizer_digest") == version)
        return own.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(name, content)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_A_TIME):
                batch = whole.slice(at, TEXTS_AT_A_TIME)
                counts = pa.array(count(batch.column("text").to_pylist()), pa.int64())
                yield pa.record_batch([batch.column("content_digest"), counts], ["content_digest", "n_tokens"])

    missing = digests.select("content_digest", "pick").join(stored(), "content_digest", "left_anti")
    chosen = missing.groupBy("content_digest").agg(F.min("pick").alias("pick"))
    found = rows.select("content_digest", "pick", "text").join(chosen, ["content_digest", "pick"], "left_semi")
    counted = found.select("content_digest", "text").mapInArrow(encode, "content_digest binary, n_tokens long")
    counted.select("content_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache)
    return (
        digests.select("id", "n_bytes", "content_digest")
        .join(stored(), "content_digest")
        .select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
    )
