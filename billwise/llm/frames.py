"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.sinks.tables import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """True where two frames agree in ``columns``, nulls included."""
    return reduce(Column.__and__, (left[c].eqNullSafe(right[c]) for c in columns))
