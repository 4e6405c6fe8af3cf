"""Every job with reference SQL returns the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

from billwise import jobs
from billwise.plans import reference_sql
from tests.compare import duckdb_rows, spark_rows
from tests.conftest import landing

CASES = sorted(reference_sql.all_queries().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_job_matches_reference_sql(spark, name, sql, folder):
    got = spark_rows(getattr(jobs, name)(spark, landing(folder)))
    want = duckdb_rows(sql, landing(folder))
    assert got == want, (
        f"{name}: only in spark {list((got - want).items())[:3]}, only in duckdb {list((want - got).items())[:3]}"
    )
