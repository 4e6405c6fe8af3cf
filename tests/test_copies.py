"""Groups of copied bills against a brute-force version, and components of long chains."""

from __future__ import annotations

from collections import defaultdict

import pytest

from billwise import jobs
from billwise.operators import graph
from billwise.plans.bills import src_bills
from billwise.sources.landing import Landing
from tests.conftest import landing


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else None


def brute_force(rows, threshold=0.8):
    """The groups, as sets of bills, from comparing all sets that share a shingle."""
    bills, holding, leader = defaultdict(list), defaultdict(set), {}
    for session, bill, text in rows:
        if (own := shingles(text)) is not None:
            bills[own].append((session, bill))
            leader.setdefault(own, own)
            for shingle in own:
                holding[shingle].add(own)

    def find(x):
        while leader[x] is not x:
            x = leader[x]
        return x

    for own in bills:
        for other in set().union(*(holding[s] for s in own)):
            if min(len(own), len(other)) >= threshold * max(len(own), len(other)) and len(own & other) >= threshold * len(own | other):
                leader[find(own)] = find(other)
    groups = defaultdict(set)
    for own, members in bills.items():
        groups[find(own)].update(members)
    return {frozenset(g) for g in groups.values() if len(g) > 1}


def found_groups(df):
    groups, facts = defaultdict(set), {}
    for r in df.collect():
        groups[r.group_id].add((r.requested_session, r.bill_id))
        facts[r.group_id] = r.group_size, r.sessions
    assert facts == {k: (len(g), len({session for session, _ in g})) for k, g in groups.items()}
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_bills(spark, folder):
    land = Landing(spark, landing(folder))
    wanted = brute_force(src_bills(land.bill_entries).select("requested_session", "bill_id", "description").collect())
    assert wanted and found_groups(jobs.copied_bill_groups(spark, land.folder)) == wanted


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    stored, store = [], graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: stored.append(1) or store(df))
    edges = spark.range(600).selectExpr("explode(array(id, id + 1)) as v", "id as h")
    rows = graph.bipartite_components(edges, [], "v", "h").collect()
    assert {(r.component, r.component_size) for r in rows} == {(0, 601)} and len(rows) == 601
    assert len(stored) <= 20
