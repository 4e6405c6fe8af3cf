"""Generic operators: latest per key, page walks, ranking and ordered reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from billwise.operators import latest_per_key, mark_walked_pages, read_ordered, top_k_per_group, walk_summary


def test_latest_per_key_breaks_ties_on_second_column(spark):
    rows = [("k", 1, 5, "old"), ("k", 2, 1, "tie-low"), ("k", 2, 3, "tie-high"), ("j", None, 1, "only")]
    df = spark.createDataFrame(rows, "key string, t int, id int, v string")
    got = {r["key"]: r["v"] for r in latest_per_key(df, ["key"], ["t", "id"], ["v"]).collect()}
    assert got == {"k": "tie-high", "j": "only"}


def test_latest_per_key_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("key"), F.col("id").alias("t"), (F.col("id") * 3).alias("v"))
    a = {tuple(r) for r in latest_per_key(df.repartition(1), ["key"], ["t"]).collect()}
    b = {tuple(r) for r in latest_per_key(df.repartition(13), ["key"], ["t"]).collect()}
    assert a == b and len(a) == 37


def test_page_walk_stops_at_first_gap_or_bad_page(spark):
    rows = [
        ("s1", 1, True), ("s1", 2, True), ("s1", 3, False), ("s1", 4, True),  # failed page 3
        ("s2", 1, True), ("s2", 3, True),  # page 2 missing
        ("s3", 1, False), ("s3", 2, True),  # first page bad
        ("s4", 1, True), ("s4", 2, True),
    ]
    df = spark.createDataFrame(rows, "scope string, page int, good boolean")
    marked = mark_walked_pages(df, ["scope"])
    counted = sorted((r.scope, r.page) for r in marked.where("counted").collect())
    assert counted == [("s1", 1), ("s1", 2), ("s2", 1), ("s4", 1), ("s4", 2)]
    summary = {r.scope: (r.pages_counted, r.next_page) for r in walk_summary(marked, ["scope"]).collect()}
    assert summary == {"s1": (2, 3), "s2": (1, 2), "s3": (0, 1), "s4": (2, 3)}


def test_top_k_per_group_orders_nulls_last(spark):
    rows = [("g", None, 5), ("g", "b", 5), ("g", "a", 5), ("g", "c", 1), ("h", "z", 2)]
    df = spark.createDataFrame(rows, "g string, name string, n int")
    order = [F.col("n").desc(), F.col("name").asc_nulls_last()]
    got = [(r.g, r.name, r["rank"]) for r in top_k_per_group(df, ["g"], order, 3).orderBy("g", "rank").collect()]
    assert got == [("g", "a", 1), ("g", "b", 2), ("g", None, 3), ("h", "z", 1)]


def test_read_ordered_zero_or_none_limit_means_all(spark):
    df = spark.createDataFrame([(i, None if i % 3 == 0 else str(i)) for i in range(10)], "i int, s string")
    assert read_ordered(df, ["s"], 0).count() == 10
    assert read_ordered(df, ["s"], None).count() == 10
    first = read_ordered(df, ["s", "i"], 3).collect()
    assert [r.s for r in first] == ["1", "2", "4"]
    assert [r.s for r in read_ordered(df, ["s", "i"], None).collect()][-4:] == [None] * 4
