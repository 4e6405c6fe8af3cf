"""Legislator roster tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise import config
from billwise.functions import canonical_url, null_placeholders

# Roster columns in table order.
ROSTER_COLUMNS = (
    "id",
    "name",
    "current_party",
    "current_district",
    "current_chamber",
    "given_name",
    "family_name",
    "gender",
    "email",
    "birth_date",
    "image",
    "links",
    "capitol_address",
    "capitol_voice",
    "district_address",
    "district_voice",
    "jurisdiction",
)


def build_src_legislators(
    roster: DataFrame,
    tokens=config.PLACEHOLDER_TOKENS,
    marker: str = config.IMAGE_HOST_MARKER,
    prefix: str = config.IMAGE_CANONICAL_PREFIX,
) -> DataFrame:
    """The source legislator table: placeholders nulled, image URLs canonicalised.

    Every column stays text; other values are unchanged, and rows are never
    merged, so namesakes stay separate. Extra columns pass through unchanged.
    """
    cols = []
    for c in roster.columns:
        value = null_placeholders(c, tokens)
        if c == "image":
            value = canonical_url(value, marker, prefix)
        cols.append(value.alias(c))
    return roster.select(*cols)


def roster_for(src_legislators: DataFrame, jurisdiction: str) -> DataFrame:
    """Source legislator rows of one jurisdiction."""
    return src_legislators.where(F.col("jurisdiction") == F.lit(jurisdiction))


def roster_profile_completeness(src_legislators: DataFrame) -> DataFrame:
    """Per jurisdiction: legislators and how many have each reported profile field."""
    return src_legislators.groupBy("jurisdiction").agg(
        F.count(F.lit(1)).alias("legislators"),
        *[F.count(c).alias(c) for c in config.PROFILE_COLUMNS],
    )


def roster_namesakes(roster: DataFrame) -> DataFrame:
    """Full names held by two or more roster rows of a jurisdiction, with their ids."""
    groups = roster.groupBy("jurisdiction", "name").agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("id")).alias("ids")
    )
    return groups.where(F.col("rows") >= 2)
