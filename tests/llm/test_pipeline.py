"""The whole pipeline on the invented documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import SCHEMA


def test_stages_keep_clean_documents_and_their_columns(spark, docs, documents, scratch_dir):
    folder = f"{scratch_dir}/documents.parquet"
    docs.write.parquet(folder)
    kept, sizes = spark.read.parquet(folder), []
    for name, stage in corpus_pipeline.STAGES:
        columns, before = kept.columns, kept
        stage(spark, kept, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        kept = spark.read.parquet(f"{scratch_dir}/{name}")
        if stage is not corpus_pipeline.pack_sequences:
            assert kept.columns == columns and kept.join(before, "doc_id", "left_anti").isEmpty()
        sizes.append(kept.select("doc_id").distinct().count())
    assert sizes == sorted(sizes, reverse=True) and sizes[2] < sizes[1] < sizes[0]
    first = {r[0] for r in spark.read.parquet(f"{scratch_dir}/language identification").select("doc_id").collect()}
    assert first >= {i for i, *_ in documents if i < 200}
    assert not first & {i for i, text, *_ in documents if not any(c.isalpha() for c in text or "")}


def test_pipeline_of_an_empty_table(spark, no_docs, scratch_dir):
    no_docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_columns_named_like_the_stages_own_stay_as_they_are(spark, documents, scratch_dir):
    rows = [(*d, d[0], f"place {d[0]}", None) for d in documents]
    spark.createDataFrame(rows, SCHEMA + ", row long, row_ string, Times int").write.parquet(f"{scratch_dir}/rows")
    docs = spark.read.parquet(f"{scratch_dir}/rows")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns and kept.count() > 0
        assert kept.where("not (row <=> doc_id) or row_ != concat('place ', doc_id) or Times is not null").isEmpty()


def test_one_row_stays_of_repeated_rows_and_of_rows_without_id(spark, documents, scratch_dir):
    text, other = documents[1][1] + " " + documents[2][1], documents[3][1] + " " + documents[4][1]
    rows = [(1, text, "en", "a")] * 3 + [(None, text, "en", "a")] * 2 + [(None, other, "en", "b")] * 2
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/rows")
    docs = spark.read.parquet(f"{scratch_dir}/rows")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, scratch_dir).select("doc_id", "text").collect()
        assert sorted(map(tuple, kept), key=str) == sorted([(1, text), (None, other)], key=str)


def test_ambiguous_documents_go_even_if_they_name_a_language(spark, documents, scratch_dir):
    clean = [d for d in documents if d[0] < 200]
    # Two letters say nothing about a language, so a label is right by chance only.
    pairs = [a + b for a in "abcdefghij" for b in "uvwxyz"]
    rows = clean + [(900 + i, pairs[i // 3], ["de", "en", "fr"][i % 3], "a") for i in range(3 * len(pairs))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/rows")
    kept = corpus_pipeline.identify_languages(spark, spark.read.parquet(f"{scratch_dir}/rows"), scratch_dir)
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(d[0] for d in clean)
