"""Ordered reads return their rows in the promised order."""

from __future__ import annotations

import os

import duckdb
import pytest

from billwise import jobs
from billwise.plans import reference_sql
from tests.compare import LANDING_TABLES, _norm
from tests.conftest import landing


def duckdb_ordered(sql, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.READ_ORDERS))
def test_read_order(spark, name, folder):
    order = reference_sql.READ_ORDERS[name]
    got = [r.asDict() for r in getattr(jobs, name)(spark, landing(folder)).collect()]
    want = duckdb_ordered(reference_sql.all_queries()[name], landing(folder))
    keys = [c for c, _ in order]
    assert [tuple(_norm(r[k]) for k in keys) for r in got] == [tuple(_norm(r[k]) for k in keys) for r in want]
