"""Graph, similarity and sketch jobs against brute-force versions on the landing tables."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from billwise import jobs
from billwise.plans import network, sketches
from billwise.plans.sponsors import flatten_all_sponsorships
from billwise.sources.landing import Landing
from tests.conftest import landing

FOLDERS = ["sf0.01", "odd"]


def flat_rows(spark, folder):
    return flatten_all_sponsorships(Landing(spark, landing(folder)).sponsor_responses)


def union_find_components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    bills = defaultdict(set)
    for r in rows:
        g = (r.jurisdiction, r.session)
        find((g, r.ocd_person_id))
        bills[(g, r.bill_number.replace(" ", "") if r.bill_number else None)].add((g, r.ocd_person_id))
    for people in bills.values():
        people = sorted(people)
        for p in people[1:]:
            a, b = find(people[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    out = {}
    for members in groups.values():
        label = min(m[1] for m in members)
        for m in members:
            out[(m[0][0], m[0][1], m[1])] = (label, len(members))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_components_match_union_find(spark, folder):
    flat = flat_rows(spark, folder)
    rows = [r for r in flat.collect() if r.ocd_person_id is not None]
    want = union_find_components(rows)
    got = {(r.jurisdiction, r.session, r.ocd_person_id): (r.component, r.component_size)
           for r in network.cosponsor_components(flat).collect()}
    assert got == want


def power_iteration(vertices, edges, d=0.85, iters=2000):
    idx = {v: i for i, v in enumerate(sorted(vertices))}
    n = len(idx)
    out = np.zeros(n)
    for (u, _), w in edges.items():
        out[idx[u]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        nxt = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for (u, v), w in edges.items():
            nxt[idx[v]] += d * r[idx[u]] * w / out[idx[u]]
        if np.abs(nxt - r).sum() < 1e-13:
            r = nxt
            break
        r = nxt
    return {v: r[i] for v, i in idx.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_pagerank_matches_power_iteration(spark, folder):
    flat = flat_rows(spark, folder)
    rows = [r for r in flat.collect() if r.ocd_person_id is not None]
    graphs = defaultdict(lambda: (set(), Counter()))
    per_bill = defaultdict(lambda: defaultdict(set))
    for r in rows:
        g = (r.jurisdiction, r.session)
        graphs[g][0].add(r.ocd_person_id)
        per_bill[g][r.bill_number.replace(" ", "")].add((r.ocd_person_id, bool(r.is_primary)))
    for g, bills in per_bill.items():
        for members in bills.values():
            prim = {p for p, is_p in members if is_p}
            co = {p for p, is_p in members if not is_p}
            for u in co:
                for v in prim:
                    if u != v:
                        graphs[g][1][(u, v)] += 1
    got = {(r.jurisdiction, r.session, r.ocd_person_id): r["rank"]
           for r in network.sponsor_network_rank(flat).collect()}
    for g, (verts, edges) in graphs.items():
        want = power_iteration(verts, edges)
        assert math.isclose(sum(got[(*g, v)] for v in verts), 1.0, rel_tol=1e-9)
        for v, rank in want.items():
            assert math.isclose(got[(*g, v)], rank, rel_tol=1e-6, abs_tol=1e-9)


def shingles(text):
    words = text.lower().split()
    if len(words) < 3:
        return frozenset([" ".join(words)])
    return frozenset(" ".join(words[i:i + 3]) for i in range(len(words) - 2))


def brute_similar(bills, threshold):
    by_session = defaultdict(list)
    for b in bills:
        if b.description is not None:
            by_session[b.requested_session].append((b.bill_id, shingles(b.description)))
    out = {}
    for s, items in by_session.items():
        for (a, x), (b, y) in itertools.combinations(items, 2):
            j = len(x & y) / len(x | y)
            if j >= threshold:
                out[(s, min(a, b), max(a, b))] = j
    return out


def test_shingle_sets_are_not_broadcast(spark, capsys):
    jobs.similar_bill_descriptions(spark, landing("sf0.01")).explain()
    lines = capsys.readouterr().out.splitlines()
    assert any("sh_a" in line for line in lines)
    sent = [below for line, below in zip(lines, lines[1:]) if "BroadcastExchange" in line]
    assert not [line for line in sent if "sh" in line.replace("[", " ").replace("#", " ").split() or "first(sh" in line or "sh_" in line]


@pytest.mark.parametrize("folder", FOLDERS)
def test_sketches_within_tolerance(spark, folder):
    flat = flat_rows(spark, folder)
    rows = flat.collect()
    exact = defaultdict(set)
    per_bill = defaultdict(Counter)
    people = Counter()
    for r in rows:
        g = (r.jurisdiction, r.session)
        exact.setdefault(g, set())
        if r.ocd_person_id is not None:
            exact[g].add(r.ocd_person_id)
            people[r.ocd_person_id] += 1
        per_bill[g][r.bill_number.replace(" ", "") if r.bill_number else None] += 1
    est = {(r.jurisdiction, r.session): r.distinct_sponsors_est for r in sketches.approx_distinct_sponsors(flat).collect()}
    assert est.keys() == exact.keys()
    for g, ids in exact.items():
        assert abs(est[g] - len(ids)) <= 0.05 * len(ids)
    for r in sketches.sponsors_per_bill_quantiles(flat).collect():
        ns = sorted(per_bill[(r.jurisdiction, r.session)].values())
        assert r.bills == len(ns)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(ns))
            slack = max(1, math.ceil(0.01 * len(ns)))
            ranks = [i + 1 for i, x in enumerate(ns) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
    total = sum(people.values())
    heavy = {r.ocd_person_id: r.share_est for r in sketches.heavy_sponsors(flat).collect()}
    for p, n in people.items():
        if n >= 0.01 * total:
            assert abs(heavy[p] - n / total) <= 0.0025
        if n < 0.005 * total:
            assert p not in heavy
