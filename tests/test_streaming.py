"""Streaming jobs: final results equal their batch definitions; restarts add nothing."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from billwise import jobs
from billwise.functions import status_as_int
from billwise.plans.audit import tagged_responses
from billwise.sinks.tables import TableStore
from billwise.sources.landing import Landing
from billwise.sources.responses import request_ok
from billwise.streaming import landings
from tests.compare import spark_rows
from tests.conftest import landing


def copy_landing(src, dst, tables):
    os.makedirs(dst, exist_ok=True)
    for t in tables:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))


def test_latest_status_stream_matches_batch_and_survives_restart(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    copy_landing(landing("odd"), folder, ["bill_entries"])
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    checkpoint = os.path.join(scratch_dir, "ck")
    first = spark_rows(landings.latest_bill_status(spark, folder, store, checkpoint))
    again = spark_rows(landings.latest_bill_status(spark, folder, store, checkpoint))
    assert first == again
    entries = Landing(spark, folder).bill_entries
    want = spark_rows(landings.latest_status_table(landings.latest_status_state(entries)))
    assert first == want
    keys = [(r[0], r[1]) for r in first.elements()]
    assert len(keys) == len(set(keys))


def test_newly_passed_stream_counts_each_bill_once(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    copy_landing(landing("odd"), folder, ["bill_entries"])
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    got = landings.newly_passed_bills(spark, folder, store, os.path.join(scratch_dir, "ck"))
    rows = got.collect()
    assert len({(r.requested_session, r.bill_id) for r in rows}) == len(rows)
    entries = Landing(spark, folder).bill_entries.where(
        F.col("bill_id").isNotNull() & (status_as_int("status") == 4)
    )
    firsts = entries.groupBy("requested_session", "bill_id").agg(F.min("fetched_at").alias("first"))
    assert spark_rows(got.select("requested_session", "bill_id", "first_passed_at")) == spark_rows(firsts)


def test_hourly_outcomes_stream_matches_batch(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    copy_landing(landing("odd"), folder, ["sponsor_responses", "committee_pages", "summary_searches"])
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    got = landings.request_outcomes_hourly(spark, folder, store, os.path.join(scratch_dir, "ck"))
    rows = tagged_responses(Landing(spark, folder)).dropDuplicates(["service", "request_id"])
    want = rows.groupBy("service", F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~request_ok()).alias("failures")
    )
    assert spark_rows(got) == spark_rows(want)


def test_dedupe_stream_lands_each_request_once_across_restarts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    copy_landing(landing("odd"), folder, ["sponsor_responses"])
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    landings.dedupe_responses(spark, folder, out, ck)
    got = landings.dedupe_responses(spark, folder, out, ck)
    want = Landing(spark, folder).sponsor_responses.dropDuplicates(["request_id"])
    assert spark_rows(got) == spark_rows(want)


def test_late_requests_land_and_a_new_checkpoint_loses_nothing(spark, scratch_dir):
    # Invented responses: the second file holds a request fetched four years before the first.
    def land(table, request, year):
        row = spark.createDataFrame([(request, f"{year}-05-01 10:00:00")], "request_id long, fetched_at string")
        shape = spark.read.parquet(landing("sf0.001") + f"/{table}.parquet").schema
        made = row.select(*(F.col(f.name).cast(f.dataType) if f.name in row.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in shape))
        made.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{table}.parquet")

    store = TableStore(spark, f"{scratch_dir}/store")
    for number, year in enumerate((2026, 2022)):
        for table in ("sponsor_responses", "committee_pages", "summary_searches"):
            land(table, number, year)
        landed = landings.dedupe_responses(spark, scratch_dir, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
        assert landed.count() == number + 1
        counts = landings.request_outcomes_hourly(spark, scratch_dir, store, f"{scratch_dir}/counts-{number}")
        assert counts.agg(F.sum("requests")).first()[0] == 3 * (number + 1)


def test_stream_jobs_go_on_in_their_folder(spark, scratch_dir):
    for job in (jobs.stream_latest_bill_status, jobs.stream_dedupe_responses):
        folder = os.path.join(scratch_dir, job.__name__)
        first = spark_rows(job(spark, landing("odd"), folder))
        assert first and spark_rows(job(spark, landing("odd"), folder)) == first
