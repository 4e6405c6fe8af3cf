"""Histories, changes, checks, suggestions and scorecards against plain Python versions."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from billwise import jobs
from billwise.plans import refresh
from billwise.plans.bills import src_bills
from billwise.plans.changes import committee_membership_changes, sponsor_list_history
from billwise.plans.master import master_state, master_table
from billwise.plans.sponsors import flatten_all_sponsorships
from billwise.sinks.tables import TableStore
from billwise.sources.landing import COMMITTEE_WALKS, SPONSOR_RECHECKS, Landing
from tests.compare import spark_rows
from tests.conftest import landing

FOLDERS = ["sf0.01", "odd"]
DAY = 86_400


def parsed(body):
    try:
        return json.loads(body or "")
    except ValueError:
        return None


@pytest.fixture(scope="module", params=FOLDERS)
def land(spark, request):
    return Landing(spark, landing(request.param))


def test_sponsor_list_history(spark, land):
    seen = {}
    for again, name in enumerate(["sponsor_responses", SPONSOR_RECHECKS]):
        for r in land.table(name).collect():
            body = parsed(r.body)
            if r.http_status != 200 or not isinstance(body, dict) or body.get("results") is None:
                continue
            lists = defaultdict(set)
            for result in body["results"]:
                if result.get("identifier") is not None:
                    people = [(s.get("person") or {}).get("id") for s in result.get("sponsorships") or []]
                    lists[result["identifier"].replace(" ", "")].update(p for p in people if p is not None)
            for key, people in lists.items():
                at = seen.setdefault((r.jurisdiction, r.session, key), {})
                at[r.fetched_at] = max(at.get(r.fetched_at, (-1,)), (r.request_id, again, tuple(sorted(people))))
    wanted = Counter()
    for bill, at in seen.items():
        runs = []
        for when in sorted(at):
            people = at[when][2]
            if not runs or runs[-1][1] != people:
                runs.append((when, people))
        for k, (when, people) in enumerate(runs):
            before = runs[k - 1][1] if k else ()
            until = runs[k + 1][0].isoformat() if k + 1 < len(runs) else None
            joined, left = (tuple(sorted(set(a) - set(b))) for a, b in ((people, before), (before, people)))
            wanted[(*bill, when.isoformat(), until, people, joined, left)] += 1
    assert spark_rows(jobs.sponsor_list_history(spark, land.folder)) == wanted
    assert any(key[6] for key in wanted) and any(key[7] for key in wanted)
    mixed = sponsor_list_history(land.sponsor_responses.unionByName(land.sponsor_responses).repartition(5), land.table(SPONSOR_RECHECKS))
    assert spark_rows(mixed) == wanted


def test_committee_membership_changes(spark, land):
    pages = {}
    for r in land.table(COMMITTEE_WALKS).collect():
        key = (r.jurisdiction, r.chamber, r.walk_id), r.page
        pages[key] = max(pages.get(key, r), r, key=lambda x: (x.fetched_at, x.request_id))
    walks = defaultdict(list)
    for walk in {walk for walk, _ in pages}:
        members, page = {}, 1
        while (r := pages.get((walk, page))) and r.http_status == 200 and (parsed(r.body) or {}).get("results"):
            for c in json.loads(r.body)["results"]:
                for m in c.get("memberships") or []:
                    if c["id"] is not None and m.get("person") and m["person"]["id"] is not None:
                        members.setdefault((c["id"], m["person"]["id"]), []).append((c["name"], m["person"]["name"]))
            page += 1
        if r and r.http_status == 200 and (parsed(r.body) or {}).get("results") == []:
            walks[walk[:2]].append((pages[walk, 1].fetched_at, walk[2], members))
    wanted = Counter()
    for scope, found in walks.items():
        found.sort(key=lambda w: w[:2])
        for (_, a, before), (_, b, after) in zip(found, found[1:]):
            for pair in before.keys() ^ after.keys():
                names = before.get(pair) or after[pair]
                least = [min((n[k] for n in names if n[k] is not None), default=None) for k in (0, 1)]
                wanted[(*scope, a, b, *pair, "left" if pair in before else "joined", *least)] += 1
    assert wanted and spark_rows(jobs.committee_membership_changes(spark, land.folder)) == wanted
    twice = land.table(COMMITTEE_WALKS).unionByName(land.table(COMMITTEE_WALKS)).repartition(4)
    assert spark_rows(committee_membership_changes(twice)) == wanted


def topics_of(land):
    keywords = defaultdict(set)
    for r in land.topic_keywords.collect():
        keywords[r.topic].add(r.keyword)
    return lambda title, description: sorted(t for t, ks in keywords.items() if any(k in (title or "") or k in (description or "") for k in ks))


def test_suggest_topic_keywords(spark, land):
    topics, every, matching = topics_of(land), Counter(), Counter()
    for r in src_bills(land.bill_entries).collect():
        text = f"{r.title or ''} {r.description or ''}"
        words = {w.lower() for w in re.findall(r"[^\W\d_]+", text)}
        every.update(words)
        matching.update((t, w) for t in topics(r.title, r.description) for w in words)
    wanted = []
    for topic in {t for t, _ in matching}:
        found = [(-n / every[w], -n, w) for (t, w), n in matching.items() if t == topic and n >= 10 and every[w] > n]
        wanted += [(topic, k, w, -n, every[w] + n, round(-p, 9)) for k, (p, n, w) in enumerate(sorted(found)[:20], 1)]
    assert wanted and spark_rows(jobs.suggest_topic_keywords(spark, land.folder)) == Counter(wanted)


def test_bill_action_latency(spark, land):
    topics, seen, passed = topics_of(land), {}, {}
    number = re.compile(r"\s*4(\.0*)?\s*")
    for r in land.bill_entries.where("bill_id is not null").collect():
        key = r.requested_session, r.bill_id
        seen[key] = min(seen.get(key, r.fetched_at), r.fetched_at)
        if number.fullmatch(r.status or ""):
            passed[key] = min(passed.get(key, r.fetched_at), r.fetched_at)
    groups = defaultdict(list)
    for r in master_table(master_state(land.bill_entries)).collect():
        key = r.requested_session, r.bill_id
        if key in passed:
            for topic in topics(r.title, r.description):
                groups[r.requested_session, topic].append((passed[key] - seen[key]).total_seconds() / DAY)
    found = {(r.requested_session, r.topic): r[2:] for r in jobs.bill_action_latency(spark, land.folder).collect()}
    assert found.keys() == groups.keys()
    for group, all_days in groups.items():
        timed = sorted(d for d in all_days if d > 0)
        bills, n, mean, median, longest = found[group]
        assert (bills, n) == (len(all_days), len(timed))
        if timed:
            assert (mean, median, longest) == pytest.approx((fmean(timed), timed[math.ceil(n / 2) - 1], timed[-1]))
        else:
            assert mean is median is longest is None


def test_legislator_scorecards(spark, land):
    topics, sessions = topics_of(land), {}
    for r in jobs.session_catalog(spark, land.folder).collect():
        if None not in (r.session_name, r.year_start, r.year_end):
            sessions[r.requested_session] = r.session_name.split(" ")[0], f"{r.year_start}{r.year_end}"
    sponsors = defaultdict(list)
    for r in flatten_all_sponsorships(land.sponsor_responses).collect():
        if r.ocd_person_id is not None and r.bill_number is not None:
            sponsors[r.jurisdiction, r.session, r.bill_number.replace(" ", "")].append((r.ocd_person_id, r.sponsor_name))
    bills, names = defaultdict(dict), defaultdict(list)
    for r in src_bills(land.bill_entries).collect():
        if r.requested_session in sessions and r.number is not None:
            scope = sessions[r.requested_session]
            for person, name in sponsors[(*scope, r.number.replace(" ", ""))]:
                for topic in topics(r.title, r.description):
                    bills[(*scope, topic, person)][r.requested_session, r.bill_id] = r.status == 4
                    names[(*scope, topic, person)] += [name] if name is not None else []
    wanted = Counter()
    counts = {card: (len(own), sum(own.values())) for card, own in bills.items()}
    for card, (n, passed) in counts.items():
        rank = 1 + sum(c[:3] == card[:3] and other[1] > passed for c, other in counts.items())
        wanted[(*card, min(names[card], default=None), n, passed, round(passed / n, 9), rank)] += 1
    assert wanted and spark_rows(jobs.legislator_scorecards(spark, land.folder)) == wanted


def test_check_refreshed_tables(spark, land, scratch_dir):
    found = {(r.table_name, r.check_name): r.failures for r in jobs.check_refreshed_tables(spark, land.folder, scratch_dir).collect()}
    store = TableStore(spark, scratch_dir)
    tables = {name: store.read(name).collect() for name in refresh.PIPELINE_TABLES}
    numbers = [r.bill_number for r in tables["stg_passed_bills"]]
    known = [n for n in numbers if n is not None]
    sponsored = {(r.bill_number or "").replace(" ", "") for r in tables["stg_sponsors"]}
    summarised = {r.bill_number for r in tables["stg_summaries"] if r.ai_summary is not None}
    roster = {r.name for r in tables["src_legislators"] if r.jurisdiction == "CA"}
    top = [(r.sponsor_name, r.party) for r in tables["report_top_sponsors"]]
    members = [r.member_name for r in tables["report_influence_scores"]]
    assert found == {
        ("stg_passed_bills", "null_number"): len(numbers) - len(known),
        ("stg_passed_bills", "repeated_number"): len(known) - len(set(known)),
        ("stg_passed_bills", "no_sponsor"): sum(n is None or n.replace(" ", "") not in sponsored for n in numbers),
        ("stg_passed_bills", "no_summary"): sum(n is None or n not in summarised for n in numbers),
        ("stg_sponsors", "not_in_roster"): sum(r.sponsor_name not in roster for r in tables["stg_sponsors"]),
        ("stg_committee_members", "not_in_roster"): sum(r.member_name not in roster for r in tables["stg_committee_members"]),
        ("report_top_sponsors", "repeated_sponsor"): len(top) - len(set(top)),
        ("report_influence_scores", "repeated_member"): len(members) - len(set(members)),
    }
