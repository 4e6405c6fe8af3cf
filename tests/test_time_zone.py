"""Jobs that bucket or format fetch times give UTC results whatever the session time zone."""

from __future__ import annotations

import pytest

from billwise import jobs
from tests.compare import spark_rows
from tests.conftest import landing

JOBS = ["lookup_failure_rates_daily", "export_request_log", "bill_status_history", "monthly_passed_bills"]


@pytest.mark.parametrize("name", JOBS)
def test_results_do_not_depend_on_session_time_zone(spark, name):
    folder = landing("odd")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = spark_rows(getattr(jobs, name)(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = spark_rows(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert shifted == utc
