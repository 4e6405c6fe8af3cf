"""Approximate summaries of sponsorship data with small, mergeable state.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use the Greenwald-Khanna sketch (``percentile_approx``): both aggregate
partially on every task and merge fixed-size sketches in the shuffle, so no
task ever holds a group's raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions import strip_spaces

GRAPH = ["jurisdiction", "session"]


def approx_distinct_sponsors(flat: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct sponsoring people per jurisdiction and session (HLL++)."""
    return flat.groupBy(*GRAPH).agg(
        F.approx_count_distinct("ocd_person_id", rsd=relative_sd).cast("double").alias("distinct_sponsors_est")
    )


def sponsors_per_bill_quantiles(flat: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Bills and the 50th, 90th and 99th percentile of sponsorship rows per bill.

    Rank error is at most ``bills / accuracy`` positions; every value returned
    is an observed per-bill count.
    """
    per_bill = flat.groupBy(*GRAPH, strip_spaces("bill_number").alias("bill_key")).agg(
        F.count(F.lit(1)).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    out = per_bill.groupBy(*GRAPH).agg(F.count(F.lit(1)).alias("bills"), q.alias("_q"))
    return out.select(
        *GRAPH,
        "bills",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_sponsors(flat: DataFrame, min_share: float = 0.01) -> DataFrame:
    """People holding at least ``min_share`` of all sponsorship rows, with their share.

    Counts are exact: per-person counts aggregate partially on every task
    (memory bounded by the people a task sees, spilling beyond), and the
    total is a scalar subquery over the same rows, so the shares are exact too.
    """
    people = flat.where(F.col("ocd_person_id").isNotNull())
    counts = people.groupBy("ocd_person_id").agg(F.count(F.lit(1)).alias("n"))
    total = people.agg(F.count(F.lit(1))).scalar()
    shares = counts.select("ocd_person_id", (F.col("n") / total).alias("share_est"))
    return shares.where(F.col("share_est") >= min_share)
