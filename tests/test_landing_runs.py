"""Landing of bill lists and scheduled fetches into tables that grow."""

from __future__ import annotations

import datetime as dt
import json

from billwise.plans import daily
from billwise.sinks.tables import TableStore
from billwise.sources.bill_lists import land_bill_lists
from billwise.sources.landing import BILL_ENTRIES, GrowingLanding
from tests.conftest import landing

DOCUMENTS = "snapshot_id bigint, fetched_at timestamp, requested_session bigint, body string"


def test_documents_land_once_and_whole(spark, scratch_dir):
    land = GrowingLanding(spark, landing("sf0.001"), TableStore(spark, scratch_dir), (BILL_ENTRIES,))
    when = dt.datetime(2025, 3, 1)
    # Made-up bill lists for the test.
    entries = {"session": {"session_id": 7}, "0": {"bill_id": 1, "number": " AB 1 ", "status": 4.0, "title": "É “x”"}}
    body = json.dumps({"status": "OK", "masterlist": entries})
    first = (1, when, 7, body)
    got = land_bill_lists(land, spark.createDataFrame([first, first, (2, when, 7, body[:-9]), (3, when, 7, None)], DOCUMENTS))
    rows = sorted((r.snapshot_id, r.entry_key, r.bill_id, r.number, r.status, r.title) for r in got.collect())
    assert rows == [(1, "0", 1, " AB 1 ", "4.0", "É “x”"), (1, "session", None, None, None, None)]
    again = land_bill_lists(land, spark.createDataFrame([(2, when, 7, body), first], DOCUMENTS))
    assert sorted(r.snapshot_id for r in again.collect()) == [1, 1, 2, 2]


def test_only_what_failed_is_requested_again(spark, scratch_dir):
    land = GrowingLanding(spark, landing("sf0.01"), TableStore(spark, scratch_dir))

    def services(broken: bool) -> daily.Services:
        def empty(request: dict) -> tuple:
            return 200, '{"results": []}', None

        def search(request: dict) -> tuple:
            if broken and len(request["search_text"]) % 2:
                return 429, None, "slow down"
            return 200, '{"bills": []}', None

        unpaced = daily.Pacing(None)
        return daily.Services(*(daily.Service(transport, unpaced) for transport in (empty, search, empty)))

    daily.fetch_missing(land, services(broken=True), portion=3)
    lookups, walks = land.sponsor_responses.count(), land.committee_pages.count()
    searches = land.summary_searches.groupBy("http_status").count().collect()
    failed, found = ({r["http_status"]: r["count"] for r in searches}[status] for status in (429, 200))
    assert lookups and walks == 2 and failed and found
    daily.fetch_missing(land, services(broken=False))
    assert land.sponsor_responses.count() == lookups and land.committee_pages.count() == walks
    assert land.summary_searches.count() == 2 * failed + found
    assert land.summary_searches.where("http_status = 200").select("search_text").distinct().count() == failed + found
