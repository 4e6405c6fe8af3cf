"""Pick one row per key: the latest version, by an ordering tuple.

Landed data repeats: snapshots re-download bills, failed requests are
retried, rows are landed twice. Every "latest per key" question is answered
with one grouped ``max_by`` rather than a window, so each task first keeps
only its own latest row per key (map-side partial aggregation) before the
shuffle. A key holding a third of all rows therefore shuffles one row per
map task instead of a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the values of the row with the greatest ``order_by`` tuple.

    ``order_by`` is compared lexicographically (nulls lowest), so
    ``("fetched_at", "request_id")`` means "latest fetch, ties to the larger
    id". ``values`` defaults to every other column. Rows equal in the whole
    ordering tuple are interchangeable.
    """
    keys = list(keys)
    if values is None:
        values = [c for c in df.columns if c not in keys]
    values = [c for c in values if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order_by])
    payload = F.struct(*[F.col(c) for c in values])
    picked = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in values])


def greatest_of(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys`` holding the greatest ``order_by`` tuple, as columns."""
    ordering = F.struct(*[F.col(c) for c in order_by])
    top = df.groupBy(*keys).agg(F.max(ordering).alias("_greatest"))
    return top.select(*keys, *[F.col("_greatest")[c].alias(c) for c in order_by])


def ordering_key(*cols: str) -> Column:
    """A struct that orders rows lexicographically by ``cols``."""
    return F.struct(*[F.col(c) for c in cols])
