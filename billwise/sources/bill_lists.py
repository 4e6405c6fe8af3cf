"""Land downloaded bill lists: documents in, rows of the bill-entry landing table out.

A document is one download of a session's keyed bill list. It lands whole and
once: whatever is landed again, in any order, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.sources.files import BILL_LIST_ENTRY_TYPE
from billwise.sources.landing import BILL_ENTRIES, GrowingLanding
from billwise.sources.responses import OK_STATUS, parse_body

DOCUMENT = ["snapshot_id", "fetched_at", "requested_session"]


def whole_bill_lists(responses: DataFrame) -> DataFrame:
    """Fetched bill lists, one row per response with its parts joined.

    A download that broke off has status 0, its error and no body.
    """
    parts = F.array_sort(F.collect_set(F.when(F.col("body").isNotNull(), F.struct("part", "body"))))
    joined = responses.groupBy("request_id", "requested_session").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.min("http_status").alias("http_status"),
        parts.alias("parts"),
        F.max_by("error", "part").alias("error"),
    )
    whole = (F.col("http_status") != 0) & (F.size("parts") > 0)
    body = F.when(whole, F.array_join(F.col("parts.body"), ""))
    return joined.select("request_id", "requested_session", "fetched_at", "http_status", body.alias("body"), "error")


def bill_list_entries(documents: DataFrame) -> DataFrame:
    """One row per entry of each document (snapshot_id, fetched_at, requested_session, body), with its object key.

    Texts stay as they are and absent fields are null. A body that is no whole
    JSON document gives no rows; a document that occurs twice counts once.
    """
    bodies = documents.select(*DOCUMENT, "body", F.lit(OK_STATUS).alias("http_status"))
    parsed = parse_body(bodies, "masterlist", f"map<string, {BILL_LIST_ENTRY_TYPE}>", list_col="masterlist")
    entries = parsed.where("usable").select(*DOCUMENT, F.explode("masterlist").alias("entry_key", "entry"))
    return entries.select(*DOCUMENT, "entry_key", "entry.*").dropDuplicates([*DOCUMENT, "entry_key"])


def land_bill_lists(land: GrowingLanding, documents: DataFrame) -> DataFrame:
    """Append the entries of all ``documents`` that have not landed yet; return the landing table afterwards."""
    landed = land.bill_entries.select(*DOCUMENT).distinct()
    land.land(BILL_ENTRIES, bill_list_entries(documents.join(landed, DOCUMENT, "left_anti")))
    return land.bill_entries
