"""Incremental bill master: upsert landed bill entries, in any batches and order.

The master keeps, per (session, bill), the latest version by (fetched_at,
snapshot_id) plus the first and last sighting and the set of snapshot ids
that held the bill. Every part of that state merges associatively,
commutatively and idempotently (maximum, minimum, set union), so applying
landed rows in any split into batches, in any order and with repeats gives
the same table. The snapshot-id set of a bill is bounded by how often its
session was downloaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions import status_as_int

KEY = ["requested_session", "bill_id"]
VALUES = ["number", "status", "last_action", "last_action_date", "title", "description"]

MASTER_COLUMNS = (
    "requested_session",
    "bill_id",
    "number",
    "status",
    "last_action",
    "last_action_date",
    "title",
    "description",
    "first_seen",
    "last_seen",
    "snapshots",
)


def master_state(entries: DataFrame) -> DataFrame:
    """Merge state of a batch of landed bill entries: one row per bill."""
    rows = entries.where(F.col("bill_id").isNotNull())
    version = F.struct(
        F.col("fetched_at").alias("fetched_at"),
        F.col("snapshot_id").alias("snapshot_id"),
        *[F.col(c).alias(c) for c in VALUES],
    )
    return rows.groupBy(*KEY).agg(
        F.max(version).alias("latest"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.collect_set("snapshot_id").alias("snapshot_ids"),
    )


def merge_states(current: DataFrame, update: DataFrame) -> DataFrame:
    """Merge two master states by bill; the result is again a master state."""
    a, b = current.alias("a"), update.alias("b")
    joined = a.join(b, KEY, "full_outer")

    def pick(fn, col):
        return F.coalesce(fn(F.col(f"a.{col}"), F.col(f"b.{col}")), F.col(f"a.{col}"), F.col(f"b.{col}"))

    return joined.select(
        *KEY,
        pick(F.greatest, "latest").alias("latest"),
        pick(F.least, "first_seen").alias("first_seen"),
        pick(F.greatest, "last_seen").alias("last_seen"),
        F.array_sort(
            F.array_union(
                F.coalesce(F.col("a.snapshot_ids"), F.array().cast("array<bigint>")),
                F.coalesce(F.col("b.snapshot_ids"), F.array().cast("array<bigint>")),
            )
        ).alias("snapshot_ids"),
    )


def master_table(state: DataFrame) -> DataFrame:
    """The published master columns of a master state."""
    return state.select(
        *KEY,
        F.col("latest.number").alias("number"),
        status_as_int("latest.status").alias("status"),
        F.col("latest.last_action").alias("last_action"),
        F.col("latest.last_action_date").alias("last_action_date"),
        F.col("latest.title").alias("title"),
        F.col("latest.description").alias("description"),
        "first_seen",
        "last_seen",
        F.size(F.array_distinct("snapshot_ids")).cast("bigint").alias("snapshots"),
    )
