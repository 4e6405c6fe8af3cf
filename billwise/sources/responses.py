"""Parse landed service responses.

Each landed response row holds the raw ``body`` text. The documented list is read
with one typed ``from_json`` pass, which also tells whether the body is whole. A
broken body never fails the job: it becomes a reject with a reason instead.

Spark's JSON readers stop at the end of the first value. So that text after it is
noticed, a body is read as the first element of an array that ends with an empty
object: a sound body gives two elements. A key that occurs twice in an object is
allowed, and its last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Typed shape of the sponsor service's result list.
SPONSOR_RESULTS_TYPE = (
    "array<struct<id:string, session:string, identifier:string, title:string, "
    "sponsorships:array<struct<primary:boolean, classification:string, entity_type:string, "
    "name:string, person:struct<id:string, name:string, party:string, "
    "current_role:struct<title:string, org_classification:string, district:string>>>>>>"
)

# Typed shape of the committee service's result list.
COMMITTEE_RESULTS_TYPE = (
    "array<struct<id:string, name:string, classification:string, parent_id:string, "
    "memberships:array<struct<person:struct<id:string, name:string>, role:string>>>>"
)

# Typed shape of the summary service's hit list.
SUMMARY_BILLS_TYPE = (
    "array<struct<billID:string, stateBillID:string, stateCode:string, sessionName:string, "
    "billName:string, aiSummary:string>>"
)

# Per service: the field holding the documented list and its type.
SERVICE_LISTS = {
    "sponsors": ("results", SPONSOR_RESULTS_TYPE),
    "committees": ("results", COMMITTEE_RESULTS_TYPE),
    "summaries": ("bills", SUMMARY_BILLS_TYPE),
}

OK_STATUS = 200


def parse_body(
    df: DataFrame,
    list_field: str,
    list_type: str,
    body_col: str = "body",
    status_col: str = "http_status",
    list_col: str = "items",
) -> DataFrame:
    """Add ``json_ok``, ``list_col`` and ``usable`` to landed response rows.

    * ``json_ok``: the body parses as JSON.
    * ``list_col``: the documented list, typed; null when absent, mis-shaped
      or when the body does not parse.
    * ``usable``: status 200, the body parses and the documented list is present.

    The list comes from one pass over the body; ``json_ok`` takes another one, but
    only where a caller uses it.
    """
    items = F.when(F.size("_elements") == 2, F.col("_elements")[0][list_field])
    return (
        df.withColumn("_elements", _elements(F.col(body_col), f"struct<{list_field}:{list_type}>"))
        .withColumn("json_ok", json_parses(body_col))
        .withColumn(list_col, items)
        .withColumn("usable", (F.col(status_col) == OK_STATUS) & F.col(list_col).isNotNull())
        .drop("_elements")
    )


def _elements(body: Column, element_type: str) -> Column:
    """``body`` and an empty object as an array; null when that is no JSON."""
    return F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), f"array<{element_type}>", {"allowSingleQuotes": "false"})


def json_parses(body: Column | str) -> Column:
    """True when the body text is one JSON value with nothing after it."""
    b = F.col(body) if isinstance(body, str) else body
    return F.coalesce(F.size(_elements(b, "string")) == 2, F.lit(False))


def request_ok(status: Column | str = "http_status", body: Column | str = "body") -> Column:
    """A request succeeded: status 200 and a body that parses as JSON."""
    s = F.col(status) if isinstance(status, str) else status
    return (s == OK_STATUS) & json_parses(body)


def reject_reason(
    status: Column | str = "http_status",
    body: Column | str = "body",
    items: Column | str = "items",
) -> Column:
    """Why a response cannot be used, or null when it can.

    ``http_error`` for a non-200 status; otherwise ``empty_body`` for a null or
    empty body; otherwise ``malformed`` when the documented list is missing.
    """
    s = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    i = F.col(items) if isinstance(items, str) else items
    return (
        F.when(s != OK_STATUS, F.lit("http_error"))
        .when(b.isNull() | (b == F.lit("")), F.lit("empty_body"))
        .when(i.isNull(), F.lit("malformed"))
    )


def parse_sponsor_responses(df: DataFrame) -> DataFrame:
    """Sponsor responses with ``json_ok``, ``results`` and ``usable``."""
    field, typ = SERVICE_LISTS["sponsors"]
    return parse_body(df, field, typ, list_col="results")


def parse_committee_pages(df: DataFrame) -> DataFrame:
    """Committee pages with ``json_ok``, ``results`` and ``usable``."""
    field, typ = SERVICE_LISTS["committees"]
    return parse_body(df, field, typ, list_col="results")


def parse_summary_searches(df: DataFrame) -> DataFrame:
    """Summary searches with ``json_ok``, ``bills`` and ``usable``."""
    field, typ = SERVICE_LISTS["summaries"]
    return parse_body(df, field, typ, list_col="bills")
