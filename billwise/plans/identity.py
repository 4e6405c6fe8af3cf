"""Resolve sponsor and committee-member names to roster people.

Names in service responses vary from the roster's spelling by case, spacing
and accents ('Pebaror  Peez', ' Riquinbar Roini', 'JOSÉ' vs 'Jose'). Each
distinct (source, jurisdiction, person id, name) is resolved once:

1. ``id``: the response's person id is a roster id of that jurisdiction;
2. ``name``: otherwise, exactly one roster row of the jurisdiction has the
   same normalised name;
3. ``ambiguous``: several roster rows share the normalised name (namesakes),
   so no single person is chosen;
4. ``unmatched``: neither.

Normalisation (Unicode compatibility decomposition, accents dropped, case
folded, white space collapsed) is a vectorised pandas UDF: Spark has no
built-in Unicode normaliser, and the function is a one-line helper per
value. Matching itself is equi-joins on (jurisdiction, normalised name), with
roster candidates pre-counted so namesakes never fan out the result.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from billwise.session import ship_package


def _normalise_one(name: str | None) -> str | None:
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.casefold().split())


def _normalise_series(names: pd.Series) -> pd.Series:
    """Accent-free, case-folded names with single spaces."""
    return names.map(_normalise_one, na_action="ignore")


def _norm(c: Column) -> Column:
    return pandas_udf(_normalise_series, "string")(c)


def response_names(flat_sponsors: DataFrame, flat_members: DataFrame) -> DataFrame:
    """Distinct (source, jurisdiction, person_id, name) from sponsorships and committee memberships."""
    a = flat_sponsors.select(
        F.lit("sponsor").alias("source"), "jurisdiction", F.col("ocd_person_id").alias("person_id"), F.col("sponsor_name").alias("name")
    )
    b = flat_members.select(
        F.lit("committee_member").alias("source"), "jurisdiction", F.col("member_id").alias("person_id"), F.col("member_name").alias("name")
    )
    return a.unionByName(b).where(F.col("name").isNotNull()).distinct()


def resolve_identities(names: DataFrame, roster: DataFrame) -> DataFrame:
    """Resolve every distinct response name to a roster person, with the method used."""
    ship_package(names.sparkSession)
    people = roster.select(F.col("id").alias("roster_id"), F.col("name").alias("roster_name"), "jurisdiction")
    by_id = people.select(
        "jurisdiction", F.col("roster_id").alias("id_match"), F.col("roster_name").alias("id_match_name")
    )
    by_name = (
        people.withColumn("norm", _norm(F.col("roster_name")))
        .groupBy("jurisdiction", "norm")
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.min("roster_id").alias("name_match"),
            F.min("roster_name").alias("name_match_name"),
        )
    )
    keyed = names.withColumn("norm", _norm(F.col("name")))
    joined = keyed.join(
        by_id, (keyed.jurisdiction == by_id.jurisdiction) & (keyed.person_id == by_id.id_match), "left"
    ).drop(by_id.jurisdiction)
    joined = joined.join(by_name, ["jurisdiction", "norm"], "left")
    method = (
        F.when(F.col("id_match").isNotNull(), F.lit("id"))
        .when(F.col("candidates") == 1, F.lit("name"))
        .when(F.col("candidates") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("unmatched"))
    )
    roster_id = F.when(F.col("id_match").isNotNull(), F.col("id_match")).when(
        F.col("candidates") == 1, F.col("name_match")
    )
    roster_name = F.when(F.col("id_match").isNotNull(), F.col("id_match_name")).when(
        F.col("candidates") == 1, F.col("name_match_name")
    )
    return joined.select(
        "source",
        "jurisdiction",
        "person_id",
        "name",
        F.col("norm").alias("normalised_name"),
        roster_id.alias("roster_id"),
        roster_name.alias("roster_name"),
        method.alias("method"),
    )
