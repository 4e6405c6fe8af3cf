"""Co-sponsorship networks per jurisdiction and session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions import strip_spaces
from billwise.operators.graph import bipartite_components, endorsement_pagerank

GRAPH = ["jurisdiction", "session"]


def _people(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("ocd_person_id").isNotNull()).withColumn("bill_key", strip_spaces("bill_number"))


def cosponsor_components(flat: DataFrame) -> DataFrame:
    """Connected components of people who sponsor a common bill, per jurisdiction and session."""
    edges = _people(flat).select(*GRAPH, "ocd_person_id", "bill_key")
    return bipartite_components(edges, GRAPH, "ocd_person_id", "bill_key")


def sponsor_network_rank(flat: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of co-sponsor endorsements directed at primary sponsors, per jurisdiction and session.

    Each bill counts once between two people, whatever the number of rows linking them to it.
    """
    links = _people(flat).groupBy(*GRAPH, "bill_key", "ocd_person_id").agg(
        F.coalesce(F.bool_or(~F.col("is_primary")), F.lit(False)).alias("gives"),
        F.coalesce(F.bool_or("is_primary"), F.lit(False)).alias("receives"),
    )
    return endorsement_pagerank(links, GRAPH, "ocd_person_id", "bill_key", damping)
