"""Bill profiles and stale sponsor lookups against plain Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from billwise import jobs
from billwise.plans.bills import passed_topic_bills_all_sessions, src_bills
from billwise.plans.lookups import changed_since, stale_sponsor_lookups
from billwise.plans.sponsors import flatten_all_sponsorships
from billwise.sources.landing import SPONSOR_RECHECKS, Landing
from tests.compare import spark_rows
from tests.conftest import landing
from tests.test_history_and_scorecards import parsed, topics_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def land(spark, request):
    return Landing(spark, landing(request.param))


def sessions_of(spark, land):
    names = {}
    for r in jobs.session_catalog(spark, land.folder).collect():
        state = r.session_name and r.session_name.split(" ")[0]
        names[r.requested_session] = state, None if None in (r.year_start, r.year_end) else f"{r.year_start}{r.year_end}"
    return names


def key_of(number):
    return None if number is None else number.replace(" ", "")


def test_bill_profiles(spark, land, scratch_dir):
    sessions, topics = sessions_of(spark, land), topics_of(land)
    people, parties, hits = defaultdict(set), defaultdict(set), {}
    for r in flatten_all_sponsorships(land.sponsor_responses).collect():
        bill = r.jurisdiction, r.session, key_of(r.bill_number)
        people[bill].add(r.ocd_person_id)
        parties[bill].add(r.party)
    for r in land.summary_searches.collect():
        body = parsed(r.body)
        if r.http_status == 200 and isinstance(body, dict):
            for place, hit in enumerate(body.get("bills") or []):
                if hit.get("aiSummary") is not None:
                    bill = hit["stateCode"], hit["sessionName"], key_of(hit["stateBillID"])
                    found = (r.fetched_at, r.request_id, -place), hit["aiSummary"]
                    hits[bill] = max(hits.get(bill, found), found)
    wanted = Counter()
    for r in src_bills(land.bill_entries).collect():
        bill = *sessions[r.requested_session], key_of(r.number)
        known = None not in bill
        lists = [tuple(sorted(x for x in values[bill] if known and x is not None)) for values in (people, parties)]
        summary = hits[bill][1] if known and bill in hits else None
        wanted[(r.requested_session, r.bill_id, *bill[:2], r.number, r.title, r.status, tuple(topics(r.title, r.description)), *lists, summary)] += 1
    assert spark_rows(jobs.build_bill_profiles(spark, land.folder, scratch_dir)) == wanted
    assert any(row[8] for row in wanted) and any(row[10] for row in wanted)


def test_stale_sponsor_lookups(spark, land):
    sessions, held, asked = sessions_of(spark, land), defaultdict(set), {}
    for r in land.bill_entries.where("bill_id is not null").collect():
        held[r.requested_session, r.bill_id].add((r.fetched_at, r.snapshot_id, r.change_hash))
    for name in ("sponsor_responses", SPONSOR_RECHECKS):
        for r in land.table(name).collect():
            if r.http_status == 200 and parsed(r.body) is not None:
                for key in r.identifiers:
                    at = r.jurisdiction, r.session, key
                    asked[at] = max(asked.get(at, r.fetched_at), r.fetched_at)
    wanted = Counter()
    for r in passed_topic_bills_all_sessions(land.bill_entries).collect():
        bill = *sessions[r.requested_session], key_of(r.number)
        if None in bill:
            continue
        snapshots = sorted(held[r.requested_session, r.bill_id], key=lambda s: s[:2])
        changed = snapshots.pop()
        while snapshots and snapshots[-1][2] == changed[2]:
            changed = snapshots.pop()
        looked = asked.get(bill)
        if looked is None or looked < changed[0]:
            reason = "changed" if looked else "never"
            wanted[(r.requested_session, r.bill_id, *bill, reason, changed[0].isoformat(), looked and looked.isoformat())] += 1
    assert spark_rows(jobs.stale_sponsor_lookups(spark, land.folder)) == wanted
    assert any(row[5] == "changed" for row in wanted)
    later = land.table(SPONSOR_RECHECKS).withColumn("fetched_at", F.lit("2100-01-01").cast("timestamp"))
    failed = land.sponsor_responses.unionByName(later.withColumn("http_status", F.lit(429))).repartition(5)
    assert spark_rows(stale_sponsor_lookups(land.bill_entries.repartition(3), failed, land.table(SPONSOR_RECHECKS))) == wanted
    unasked = land.sponsor_responses.where("false")
    every = stale_sponsor_lookups(land.bill_entries, unasked, unasked)
    assert {(r.reason, r.looked_up_at) for r in every.collect()} == {("never", None)}


def test_a_hash_that_comes_back_counts_from_its_return(spark):
    rows = [(1, 1, day, f"2025-01-0{day} 00:00:00", sign) for day, sign in enumerate(["a", "b", "a", "a"], 1)]
    rows += [(1, 2, day, f"2025-01-0{day} 00:00:00", None) for day in (1, 2)]
    entries = spark.createDataFrame(rows, "requested_session long, bill_id long, snapshot_id long, fetched_at string, change_hash string")
    entries = entries.withColumn("fetched_at", F.to_timestamp("fetched_at"))
    found = changed_since(entries, entries.select("requested_session", "bill_id").distinct())
    assert {r.bill_id: r.changed_at.day for r in found.collect()} == {1: 3, 2: 1}
