"""Service fetchers against a fake transport and a fake clock: batching, pacing, paging, failures."""

from __future__ import annotations

import json

from billwise.sources import remote
from billwise.sources.bill_lists import whole_bill_lists


class FakeClock:
    """A clock that only moves when the job sleeps; records every sleep."""

    def __init__(self):
        self.now = 0.0
        self.sleeps = []

    def time(self):
        return self.now

    def sleep(self, seconds):
        self.sleeps.append(seconds)
        self.now += seconds


def test_pacer_spaces_requests_for_the_shared_quota():
    clock = FakeClock()
    pacer = remote.Pacer(remote.Pacing(rate=5.0, tasks=4), clock.time, clock.sleep, slot=0)
    starts = []
    for _ in range(4):
        pacer.wait()
        starts.append(clock.now)
    assert [round(b - a, 9) for a, b in zip(starts, starts[1:])] == [0.8, 0.8, 0.8]


def summary_transport(request):
    # Made-up service answers for the test.
    if request["search_text"] == "AB 9":
        raise ConnectionError("reset by peer")
    if request["search_text"] == "SB2":
        return 429, None, "HTTP 429"
    return 200, json.dumps({"bills": [{"stateBillID": request["search_text"], "aiSummary": "x"}], "total": 1}), None


def test_per_key_fetch_lands_raw_rows_and_failures(spark):
    keys = spark.createDataFrame([("AB1",), ("SB2",), ("AB 9",), ("AB1",)], "search_text string")
    rows = remote.fetch_per_key(keys, summary_transport, pacing=remote.Pacing(None), tasks=2).collect()
    by_key = {r.search_text: r for r in rows}
    assert len(rows) == 3
    assert by_key["AB1"].http_status == 200 and json.loads(by_key["AB1"].body)["total"] == 1
    assert by_key["SB2"].http_status == 429 and by_key["SB2"].body is None
    assert by_key["AB 9"].http_status == 0 and "ConnectionError" in by_key["AB 9"].error
    assert len({r.request_id for r in rows}) == 3


def test_batches_carry_their_keys(spark):
    batches = spark.createDataFrame([(1, ["AB1", "AB2", "AB3", "AB4", "AB5"]), (2, ["SB1"])], "batch_id bigint, keys array<string>")

    def transport(request):
        return 200, json.dumps({"results": [{"identifier": k} for k in request["keys"]]}), None

    rows = remote.fetch_batches(batches, transport, pacing=remote.Pacing(None), tasks=1).collect()
    assert sorted(len(r.identifiers) for r in rows) == [1, 5]
    for r in rows:
        assert [x["identifier"] for x in json.loads(r.body)["results"]] == list(r.identifiers)


def page_transport(request):
    # Made-up committee pages: CA lower has two full pages, CA upper fails on page 2.
    full = json.dumps({"results": [{"name": "C", "memberships": []}]})
    empty = json.dumps({"results": []})
    if request["chamber"] == "lower":
        return (200, full, None) if request["page"] <= 2 else (200, empty, None)
    return (200, full, None) if request["page"] == 1 else (502, "<html>", "HTTP 502")


def test_crawl_walks_pages_in_order_until_empty_or_failed(spark):
    scopes = spark.createDataFrame([("CA", "lower"), ("CA", "upper")], "jurisdiction string, chamber string")
    rows = remote.crawl_pages(scopes, page_transport, pacing=remote.Pacing(None), tasks=2).collect()
    lower = sorted(r.page for r in rows if r.chamber == "lower")
    upper = sorted((r.page, r.http_status) for r in rows if r.chamber == "upper")
    assert lower == [1, 2, 3]
    assert upper == [(1, 200), (2, 502)]
    assert all(r.per_page == 20 for r in rows)


def test_plan_batches_cover_every_key_once(spark):
    from billwise.plans.sponsors import plan_sponsor_batches

    staged = spark.createDataFrame([(f"AB {i}",) for i in range(23)] + [("AB 1",), (None,)], "bill_number string")
    batches = plan_sponsor_batches(staged, buckets=4).collect()
    keys = [k for b in batches for k in b["keys"]]
    assert sorted(keys) == sorted({f"AB{i}" for i in range(23)})
    assert all(1 <= len(b["keys"]) <= 5 for b in batches)
    assert len({b.batch_id for b in batches}) == len(batches) >= 5


def test_only_the_last_batch_is_short(spark):
    from billwise.plans.sponsors import plan_sponsor_batches

    staged = spark.createDataFrame([(f"AB {i}",) for i in range(29)], "bill_number string")
    batches = plan_sponsor_batches(staged).collect()
    assert sorted(len(b["keys"]) for b in batches) == [4, 5, 5, 5, 5, 5]
    assert sorted(b["batch_id"] for b in batches) == list(range(6))


def test_fetch_times_do_not_follow_the_session_zone(spark):
    import time

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        scopes = spark.createDataFrame([("CA", "upper")], "jurisdiction string, chamber string")
        rows = remote.crawl_pages(scopes, page_transport, pacing=remote.Pacing(None), tasks=1)
        fetched = rows.selectExpr("unix_timestamp(fetched_at)").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert abs(fetched - time.time()) < 600


def list_transport(request):
    # Made-up bill lists: session 1 is sent in pieces, 2 breaks off, 3 comes as one string, 4 is refused.
    def pieces(broken):
        for i in range(5):
            yield f"<{i}é>" * 4
        if broken:
            raise ConnectionError("reset by peer")

    session = request["requested_session"]
    if session == 4:
        return 429, None, "HTTP 429"
    return 200, "0123456789" * 3 if session == 3 else pieces(session == 2), None


def test_bill_lists_land_in_parts_of_bounded_length(spark):
    sessions = spark.createDataFrame([(1,), (2,), (3,), (4,), (1,)], "requested_session bigint")
    landed = remote.fetch_bill_lists(sessions, list_transport, tasks=2, part_size=7).localCheckpoint()
    rows = landed.collect()
    assert max(len(r.body) for r in rows if r.body is not None) <= 7
    assert len({r.request_id for r in rows}) == 4
    whole = {r.requested_session: (r.http_status, r.body, r.error) for r in whole_bill_lists(landed).collect()}
    assert whole == {
        1: (200, "".join(f"<{i}é>" * 4 for i in range(5)), None),
        2: (0, None, "ConnectionError: reset by peer"),
        3: (200, "0123456789" * 3, None),
        4: (429, None, "HTTP 429"),
    }


def test_answers_attached_in_several_rows_reach_one_request_in_order(spark):
    rows = [(s, p, f"{s}.{p} ") for p in reversed(range(30)) for s in (1, 2, 3)]
    sessions = spark.createDataFrame(rows + rows[:5], "requested_session bigint, part int, text string")
    echo = lambda request: (200, (row["text"] for row in request["rows"]), None)
    landed = remote.fetch_bill_lists(sessions, echo, tasks=2).collect()
    assert sorted(r.body for r in landed) == ["".join(f"{s}.{p} " for p in range(30)) for s in (1, 2, 3)]
