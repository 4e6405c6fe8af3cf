"""Which sponsor lookups a daily run has to repeat, over all states and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.functions import strip_spaces
from billwise.plans.bills import passed_topic_bills_all_sessions, service_sessions
from billwise.sources.responses import request_ok

BILL = ["requested_session", "bill_id"]


def changed_since(entries: DataFrame, bills: DataFrame) -> DataFrame:
    """Since when each of ``bills`` has the change hash of its latest snapshot, as ``changed_at``.

    A hash that went away and came back counts from its return. The window holds the snapshots of one bill.
    """
    held = entries.select(*BILL, "snapshot_id", "fetched_at", "change_hash").join(bills.select(*BILL), BILL, "left_semi")
    in_order = Window.partitionBy(*BILL).orderBy("fetched_at", "snapshot_id")
    begins = (F.row_number().over(in_order) == 1) | ~F.lag("change_hash").over(in_order).eqNullSafe(F.col("change_hash"))
    runs = held.withColumn("begins", begins).where("begins")
    return runs.groupBy(*BILL).agg(F.max("fetched_at").alias("changed_at"))


def last_lookups(*responses: DataFrame) -> DataFrame:
    """When each key of a jurisdiction and session was last answered, with or without a result."""
    answered = [
        r.where(request_ok()).select("jurisdiction", "session", "fetched_at", F.explode("identifiers").alias("lookup_key"))
        for r in responses
    ]
    every = answered[0]
    for more in answered[1:]:
        every = every.unionByName(more)
    return every.groupBy("jurisdiction", "session", "lookup_key").agg(F.max("fetched_at").alias("looked_up_at"))


def stale_sponsor_lookups(entries: DataFrame, responses: DataFrame, rechecks: DataFrame) -> DataFrame:
    """Passed topic bills that were never looked up successfully, or have changed since.

    Bills without a number and those of sessions that lack a name or years cannot be requested and are left out.
    """
    bills = passed_topic_bills_all_sessions(entries).where("number is not null")
    bills = bills.join(service_sessions(entries).dropna(), "requested_session")
    bills = bills.select(*BILL, "jurisdiction", "session", strip_spaces("number").alias("lookup_key"))
    known = bills.join(changed_since(entries, bills), BILL)
    known = known.join(last_lookups(responses, rechecks), ["jurisdiction", "session", "lookup_key"], "left")
    reason = F.when(F.col("looked_up_at").isNull(), "never").when(F.col("looked_up_at") < F.col("changed_at"), "changed")
    return known.withColumn("reason", reason).where("reason is not null").select(
        *BILL, "jurisdiction", "session", "lookup_key", "reason", "changed_at", "looked_up_at"
    )
