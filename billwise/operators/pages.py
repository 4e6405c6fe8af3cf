"""Walk numbered pages of a paged service in order.

A paged walk counts pages 1, 2, ... and stops at the first page that is
missing or not good. Scopes are independent, so the walk is one window
partitioned by scope and ordered by page: the prefix of good pages is the
set of rows whose page number equals their rank and whose running "all good
so far" flag is still true. Pages of one scope are few (a scope is one
jurisdiction and chamber), so the per-scope window never holds a large
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mark_walked_pages(
    pages: DataFrame,
    scope: Sequence[str],
    page_col: str = "page",
    good_col: str = "good",
    out_col: str = "counted",
) -> DataFrame:
    """Add ``out_col``: true for pages inside the unbroken good prefix of each scope.

    ``pages`` must hold at most one row per (scope, page).
    """
    w = Window.partitionBy(*scope).orderBy(page_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    all_good = F.min(F.col(good_col).cast("int")).over(w) == 1
    rank = F.row_number().over(Window.partitionBy(*scope).orderBy(page_col))
    return pages.withColumn(
        out_col, F.coalesce(all_good & (F.col(page_col) == rank), F.lit(False))
    )


def walk_summary(
    marked: DataFrame,
    scope: Sequence[str],
    page_col: str = "page",
    counted_col: str = "counted",
) -> DataFrame:
    """Per scope: pages counted and the next page a walk must request."""
    counted = F.sum(F.col(counted_col).cast("int"))
    return (
        marked.groupBy(*scope)
        .agg(F.coalesce(counted, F.lit(0)).cast("int").alias("pages_counted"))
        .withColumn("next_page", (F.col("pages_counted") + 1).cast("int"))
    )
