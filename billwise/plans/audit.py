"""Audits of the landed service responses: rejects, failure rates, duplicates, request log.

The three response tables share a shape (request id, fetch time, status,
body), so the audits read them as one tagged union. Rows landed twice are
identical copies; de-duplication is by (service, request id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise import config
from billwise.functions import iso_utc_text, utc_day
from billwise.sources.landing import Landing
from billwise.sources.responses import (
    SERVICE_LISTS,
    parse_body,
    reject_reason,
    request_ok,
)

RESPONSE_COLUMNS = ("request_id", "fetched_at", "http_status", "body")


def tagged_responses(land: Landing, columns=RESPONSE_COLUMNS) -> DataFrame:
    """The three response tables as one union with a ``service`` label."""
    parts = [
        land.table(table).select(F.lit(service).alias("service"), *columns)
        for service, table in config.RESPONSE_TABLES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _distinct_requests(rows: DataFrame) -> DataFrame:
    """One row per (service, request id).

    Copies of a request are identical, so callers first reduce each row to its
    few derived columns (which are then identical too) and only then
    de-duplicate with a hash-based distinct: the shuffle carries those
    columns, never the response bodies.
    """
    return rows.distinct()


def quarantine_bad_responses(land: Landing) -> DataFrame:
    """Every distinct landed response that cannot be used, with its reason.

    Each landed row is judged where it is read (parse and reason are
    row-local); only the rejects, reduced to five small columns, are
    shuffled to remove landed copies.
    """
    parts = []
    for service, table in config.RESPONSE_TABLES.items():
        field, typ = SERVICE_LISTS[service]
        parsed = parse_body(land.table(table).select(*RESPONSE_COLUMNS), field, typ, list_col="items")
        parts.append(
            parsed.select(
                F.lit(service).alias("service"),
                "request_id",
                "http_status",
                reject_reason("http_status", "body", "items").alias("reason"),
                "fetched_at",
            ).where(F.col("reason").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _distinct_requests(out)


def lookup_failure_rates_daily(land: Landing) -> DataFrame:
    """Per service and UTC day: distinct requests, failures and the failure rate."""
    rows = tagged_responses(land).select(
        "service", "request_id", utc_day("fetched_at").alias("day"), (~request_ok()).alias("failed")
    )
    return (
        _distinct_requests(rows)
        .groupBy("service", "day")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("failures"))
        .withColumn("failure_rate", F.col("failures") / F.col("requests"))
    )


def duplicate_landing_report(land: Landing) -> DataFrame:
    """Per landing table: rows, distinct landing keys, extra rows and repeated keys."""
    keyed = [("bill_entries", ["snapshot_id", "entry_key"])] + [
        (table, ["request_id"]) for table in config.RESPONSE_TABLES.values()
    ]
    parts = []
    for table, key in keyed:
        per_key = land.table(table).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.count_if(F.col("_n") > 1).alias("keys_repeated"),
            ).select(
                F.lit(table).alias("table_name"),
                "rows",
                "distinct_keys",
                (F.col("rows") - F.col("distinct_keys")).alias("extra_rows"),
                "keys_repeated",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_request_log(land: Landing) -> DataFrame:
    """Every distinct landed request with its ISO 8601 UTC fetch time and outcome."""
    rows = tagged_responses(land).select(
        "service",
        "request_id",
        iso_utc_text("fetched_at").alias("fetched_iso"),
        "http_status",
        request_ok().alias("ok"),
    )
    return _distinct_requests(rows)


__all__ = [
    "duplicate_landing_report",
    "export_request_log",
    "lookup_failure_rates_daily",
    "quarantine_bad_responses",
    "tagged_responses",
]
