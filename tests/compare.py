"""Compare Spark results with DuckDB results as bags of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

LANDING_TABLES = (
    "bill_entries",
    "legislator_roster",
    "sponsor_responses",
    "committee_pages",
    "summary_searches",
    "committee_allowlist",
    "topic_keywords",
)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, folder: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
