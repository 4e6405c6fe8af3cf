"""Sorting, top-k and ordered reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_columns(spec: Sequence[str | Column]) -> list[Column]:
    """Ascending, nulls-last sort columns; ``Column`` items pass through."""
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in spec]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; plans as a single TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    Apply it to already aggregated rows: the window shuffles by group, so
    its input should be one row per ranked item, not raw events.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def read_ordered(df: DataFrame, order: Sequence[str | Column] = (), limit: int | None = None) -> DataFrame:
    """Every column of ``df``, optionally ordered, optionally limited.

    A limit of ``None`` or ``0`` means every row, never none.
    """
    out = df
    if order:
        out = out.orderBy(*sort_columns(order))
    if limit:
        out = out.limit(int(limit))
    return out
