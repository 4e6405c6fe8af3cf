"""Graph algorithms over DataFrames of edges, for many small graphs at once.

Every graph is identified by key columns (for sponsorships: jurisdiction and
session), so all graphs advance together in one set of joins per iteration.

* ``bipartite_components``: connected components of people linked through
  shared hubs (bills), by min-label propagation over person-hub edges. It
  never materialises person-person pairs, so a bill with many sponsors costs
  one edge per sponsor, not one per pair. Labels also jump to the label of
  their label, so a long chain takes few rounds.
* ``endorsement_pagerank``: PageRank of endorsements between the people of a
  hub. Rank flows from person to hub to person, so no pairs are made here either.

Iterative loops cut their lineage with tables written into the
session's checkpoint folder, so a lost executor recomputes at most one
iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.sinks.tables import fresh_run_folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the session's checkpoint folder, without its lineage.

    It is read back as a table, whose size is known. ``checkpoint()`` would keep the size
    estimated for its joins, which grows from round to round until planning takes longer than the work.
    """
    path = fresh_run_folder(df.sparkSession, "graph", "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bipartite_components(
    edges: DataFrame, keys: Sequence[str], vertex: str, hub: str
) -> DataFrame:
    """Component label (smallest vertex id) and size for every vertex of every graph.

    ``edges`` holds (keys..., vertex, hub): a vertex touches a hub. Two
    vertices are connected when a chain of shared hubs links them. ``keys`` may be
    empty, for a single graph.
    """
    keys = list(keys)
    e = edges.select(*keys, F.col(vertex).alias("v"), F.col(hub).alias("h")).distinct()
    e = checkpointed(e)
    labels = checkpointed(e.select(*keys, "v").distinct().withColumn("label", F.col("v")))
    while True:
        hub_min = e.join(labels, [*keys, "v"]).groupBy(*keys, "h").agg(F.min("label").alias("hl"))
        reach = e.join(hub_min, [*keys, "h"]).groupBy(*keys, "v").agg(F.min("hl").alias("nl"))
        # Every label is a vertex of the same component, whose own label is at most as great.
        ahead = labels.select(*keys, F.col("v").alias("label"), F.col("label").alias("further"))
        least = F.least("nl", "further")
        updated = labels.join(reach, [*keys, "v"]).join(ahead, [*keys, "label"])
        updated = checkpointed(updated.select(*keys, "v", least.alias("label"), (least < F.col("label")).alias("changed")))
        changed = updated.where("changed").limit(1).count()
        labels = updated.drop("changed")
        if changed == 0:
            break
    sizes = labels.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, [*keys, "label"]).select(
        *keys,
        F.col("v").alias(vertex),
        F.col("label").alias("component"),
        "component_size",
    )


def endorsement_pagerank(
    links: DataFrame, keys: Sequence[str], vertex: str, hub: str, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """PageRank per graph, where those who give at a hub endorse all others who receive there.

    ``links``: (keys..., vertex, hub, gives, receives), one row per vertex and hub;
    a null hub links nobody. With w(u, v) hubs where u gives and v receives, W(u)
    their sum over v, N vertices and D the rank of those who endorse nobody:
    r(v) = (1-d)/N + d * (sum r(u) w(u, v) / W(u) + D/N). Returns (keys..., vertex,
    rank); ranks sum to 1 per graph.

    What u gives at a hub goes whole to every receiver, so a receiver gets the sum
    over the hub, less what it gave itself. Each round shrinks the error by
    ``damping`` at least, so the loop ends; it stops once no graph's ranks move by
    more than ``tolerance`` in total.
    """
    keys = list(keys)
    at_vertex, at_hub = [*keys, "v"], [*keys, "h"]
    links = checkpointed(links.select(*keys, F.col(vertex).alias("v"), F.col(hub).alias("h"), "gives", "receives"))
    receivers = links.where("receives").groupBy(*at_hub).agg(F.count(F.lit(1)).alias("receivers"))
    both = F.when(F.col("gives") & F.col("receives") & F.col("h").isNotNull(), 1).otherwise(0)
    others = F.when(F.col("gives"), F.coalesce("receivers", F.lit(0))).otherwise(0) - both
    vertices = links.join(receivers, at_hub, "left").groupBy(*at_vertex).agg(
        F.sum(others).alias("weight"), F.sum(both).alias("own")
    )
    # One row per graph: adaptive execution broadcasts it where it is small.
    sizes = vertices.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    ranks = checkpointed(vertices.join(sizes, keys).withColumn("rank", 1 / F.col("n")))
    share = F.when(F.col("weight") > 0, F.col("rank") / F.col("weight")).otherwise(0.0)
    moved = None
    while moved is None or moved > tolerance:
        shares = ranks.select(*at_vertex, share.alias("share"))
        pools = links.where("gives").join(shares, at_vertex).groupBy(*at_hub).agg(F.sum("share").alias("pool"))
        received = links.where("receives").join(pools, at_hub).groupBy(*at_vertex).agg(F.sum("pool").alias("pool"))
        got = F.coalesce("pool", F.lit(0.0)) - F.col("own") * share
        flows = checkpointed(ranks.join(received, at_vertex, "left").withColumn("got", got).drop("pool"))
        totals = flows.groupBy(*keys).agg(F.sum("got").alias("total"))
        rank = damping * F.col("got") + (1 - damping * F.col("total")) / F.col("n")
        updated = flows.join(totals, keys).withColumn("step", F.abs(rank - F.col("rank"))).withColumn("rank", rank)
        moved = updated.groupBy(*keys).agg(F.sum("step").alias("step")).agg(F.max("step")).first()[0] or 0.0
        ranks = updated.drop("got", "total", "step")
    return ranks.select(*keys, F.col("v").alias(vertex), "rank")
