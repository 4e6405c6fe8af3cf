"""Atomic table replacement, refresh jobs and the incremental bill master."""

from __future__ import annotations

import os
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from billwise import jobs
from billwise.plans import bills, master, refresh
from billwise.sinks.tables import TableStore, default_store_root
from billwise.sources.landing import Landing
from tests.compare import spark_rows
from tests.conftest import landing


def test_replace_is_atomic_and_keeps_old_version_on_failure(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    assert store.replace("t", spark.range(5)) == 5
    first = store.current("t")
    bad = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert store.current("t") == first
    assert sorted(r.id for r in store.read("t").collect()) == list(range(5))
    assert store.replace("t", spark.range(3)) == 3
    assert store.read("t").count() == 3


def test_empty_result_keeps_full_schema(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    empty = spark.createDataFrame([], "a string, b array<string>, c bigint")
    assert store.replace("e", empty) == 0
    assert store.read("e").schema == empty.schema


def test_full_refresh_counts_and_rerun(spark, scratch_dir):
    land = Landing(spark, landing("sf0.01"))
    store = TableStore(spark, os.path.join(scratch_dir, "wh"))
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(land, store).collect()}
    expected = {
        "src_bills": jobs.build_src_bills(spark, land.folder).count(),
        "src_legislators": jobs.build_src_legislators(spark, land.folder).count(),
        "stg_passed_bills": jobs.stage_passed_topic_bills(spark, land.folder).count(),
        "stg_sponsors": jobs.stage_bill_sponsors(spark, land.folder).count(),
        "stg_committee_members": jobs.stage_committee_members(spark, land.folder).count(),
        "stg_summaries": jobs.stage_bill_summaries(spark, land.folder).count(),
        "report_top_sponsors": jobs.report_top_sponsors(spark, land.folder).count(),
        "report_passed_bills": jobs.report_passed_bills(spark, land.folder).count(),
        "report_influence_scores": jobs.report_influence_scores(spark, land.folder).count(),
    }
    assert counts == expected
    before = spark_rows(store.read("report_top_sponsors"))
    again = {r.table_name: r.row_count for r in refresh.full_refresh(land, store).collect()}
    assert again == counts
    assert spark_rows(store.read("report_top_sponsors")) == before
    assert spark_rows(store.read("report_top_sponsors")) == spark_rows(jobs.report_top_sponsors(spark, land.folder))
    assert store.exists("quarantine_responses") and store.exists("quarantine_entries")


def test_failed_step_leaves_later_tables_unchanged(spark, scratch_dir, monkeypatch):
    land = Landing(spark, landing("sf0.001"))
    store = TableStore(spark, os.path.join(scratch_dir, "wh"))
    refresh.full_refresh(land, store)
    before = {n: store.current(n) for n in ("stg_sponsors", "report_top_sponsors", "src_bills")}

    def broken(*args, **kwargs):
        return spark.range(3).select(F.raise_error(F.lit("service data unreadable")).cast("string").alias("x"))

    monkeypatch.setattr(refresh.sponsors, "stage_bill_sponsors_from", broken)
    with pytest.raises(Exception):
        refresh.full_refresh(land, store)
    assert store.current("stg_sponsors") == before["stg_sponsors"]
    assert store.current("report_top_sponsors") == before["report_top_sponsors"]
    assert store.current("src_bills") != before["src_bills"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_master_merge_is_order_and_batch_independent(spark, folder):
    entries = Landing(spark, landing(folder)).bill_entries
    whole = spark_rows(master.master_table(master.master_state(entries)))
    rng = random.Random(7)
    split = entries.withColumn("_b", (F.rand(seed=11) * 4).cast("int"))
    batches = [split.where(F.col("_b") == i).drop("_b") for i in range(4)]
    batches.append(batches[1])  # a repeated batch
    rng.shuffle(batches)
    state = master.master_state(batches[0])
    for b in batches[1:]:
        state = master.merge_states(state, master.master_state(b))
    assert spark_rows(master.master_table(state)) == whole


def test_replace_table_atomically_job(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    first = jobs.replace_table_atomically(spark, landing("sf0.001"), store_root=root)
    second = jobs.replace_table_atomically(spark, landing("sf0.001"), store_root=root)
    assert spark_rows(first) == spark_rows(second) == spark_rows(jobs.build_src_bills(spark, landing("sf0.001")))


def test_upsert_bill_master_incrementally(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "wh"))
    entries = Landing(spark, landing("sf0.01")).bill_entries
    halves = entries.randomSplit([0.5, 0.5], seed=3)
    refresh.upsert_bill_master(store, halves[1])
    refresh.upsert_bill_master(store, halves[0])
    got = refresh.upsert_bill_master(store, halves[1])
    assert spark_rows(got) == spark_rows(jobs.merge_bill_master(spark, landing("sf0.01")))


STORED = {
    jobs.build_src_bills: "src_bills",
    jobs.build_src_legislators: "src_legislators",
    jobs.stage_passed_topic_bills: "stg_passed_bills",
    jobs.stage_bill_sponsors: "stg_sponsors",
    jobs.stage_committee_members: "stg_committee_members",
    jobs.stage_bill_summaries: "stg_summaries",
    jobs.report_top_sponsors: "report_top_sponsors",
    jobs.report_passed_bills: "report_passed_bills",
    jobs.report_influence_scores: "report_influence_scores",
    jobs.bill_status_history: "bill_status_history",
    jobs.flatten_all_sponsorships: "flatten_all_sponsorships",
    jobs.quarantine_bad_responses: "quarantine_responses",
}


@pytest.mark.parametrize("job", STORED, ids=lambda j: j.__name__)
def test_job_stores_what_it_returns_and_its_row_count(spark, scratch_dir, job):
    store = TableStore(spark, scratch_dir)
    got = job(spark, landing("sf0.001"), store_root=scratch_dir)
    stored = store.read(STORED[job])
    assert stored.exceptAll(got).isEmpty() and got.exceptAll(stored).isEmpty()
    counts = {r.version: r.row_count for r in store.row_counts(STORED[job]).collect()}
    newest = store.current(STORED[job]).rsplit("/", 1)[-1]
    assert counts.get(newest, 0) == got.count()


READS = (jobs.read_top_sponsors, jobs.champion_cards, jobs.read_recent_bills, jobs.read_top_influencers)


def test_reads_serve_the_stored_report_and_write_nothing(spark, scratch_dir):
    folder = landing("sf0.001")
    fresh = [spark_rows(read(spark, folder, store_root=scratch_dir)) for read in READS]
    assert os.listdir(scratch_dir) == []
    stored = jobs.report_top_sponsors(spark, folder, scratch_dir)
    assert spark_rows(jobs.read_top_sponsors(spark, folder, scratch_dir)) == fresh[0] == spark_rows(stored)
    store = TableStore(spark, scratch_dir)
    store.replace("report_top_sponsors", stored.limit(1))
    assert jobs.read_top_sponsors(spark, folder, scratch_dir).count() == 1
    assert len(store.versions("report_top_sponsors")) == 2


def test_landing_folders_do_not_share_a_store(spark):
    small = spark_rows(jobs.build_src_legislators(spark, landing("sf0.001")))
    odd = spark_rows(jobs.build_src_legislators(spark, landing("odd")))
    assert default_store_root(spark, landing("odd")) != default_store_root(spark, landing("sf0.001"))
    assert small != odd


def test_writers_at_the_same_time_get_their_own_rows(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    sizes = list(range(1, 25))

    def write(n: int) -> int:
        return store.replace_and_read("shared", spark.range(n)).count()

    with ThreadPoolExecutor(8) as pool:
        assert list(pool.map(write, sizes)) == sizes
    numbers = [v.rsplit("/", 1)[-1].split("_")[0] for v in store.versions("shared")]
    assert len(set(numbers)) == len(sizes)


def test_two_jobs_refresh_the_same_table_at_once(spark, scratch_dir):
    folders = [landing("sf0.001"), landing("odd")] * 3
    with ThreadPoolExecutor(6) as pool:
        built = list(pool.map(lambda folder: spark_rows(jobs.build_src_bills(spark, folder, scratch_dir)), folders))
    for folder, rows in zip(folders, built):
        assert rows == spark_rows(bills.src_bills(Landing(spark, folder).bill_entries))


def test_master_keeps_its_rows_when_entries_land_again(spark, scratch_dir):
    first = jobs.merge_bill_master(spark, landing("sf0.001"), scratch_dir)
    again = jobs.merge_bill_master(spark, landing("sf0.001"), scratch_dir)
    assert again.exceptAll(first).isEmpty() and again.count() == first.count()
