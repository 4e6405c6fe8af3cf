"""Sources mixed to target weights by weighted fair queueing.

Documents stand in one shuffled queue per source. A document's virtual finish
time is the number of words its source has served once it is through, divided
by the source's target; taking documents in the order of these times serves all
sources in proportion. The mix ends where the total budget does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from billwise.llm.frames import WORD, same, staged

SLICE_BITS = 12
TICKS = 2048
LAST_TICK = 4 * TICKS


def source_targets(sources: DataFrame, share: float, copies: int) -> DataFrame:
    """``sources`` (source, source_size, weight) with the words that the mix should take of each.

    The targets share ``share`` times all words by weight. None exceeds
    ``copies`` times its source; the excess goes to the others by weight, until
    none is above. Sources without positive weight get 0.
    """
    sources = sources.withColumn("weight", F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)))
    most = F.col("source_size") * copies
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = most <= F.col("weight") * level
        row = sources.agg(
            F.count(F.when(capped, 1)).alias("full"),
            F.sum(F.when(capped & (F.col("weight") > 0), most)).alias("served"),
            F.sum(F.when(~capped, F.col("weight"))).alias("weight"),
        ).first()
        if row["full"] == full or not row["weight"]:
            break
        level, full = (share * total - (row["served"] or 0)) / row["weight"], row["full"]
    target = F.when(F.col("weight") > 0, F.least(most.cast("double"), F.col("weight") * level) if row["weight"] else most.cast("double"))
    return sources.withColumn("target", F.coalesce(target, F.lit(0.0)))


def mixed(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    queue_by: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: (id, source, size, source_size, target, times, rows).

    ``weights`` has (source, weight), null being a source of its own; a source
    it lacks gets nothing. ``size`` is the number of words, 0 for null, and
    ``times`` says how often the mix takes the document, at most ``copies``. The
    queue order is a hash of the id, or of the columns ``queue_by``, so a rerun takes the same documents. Repeated
    rows queue each and come back as one row with the
    times of all, and ``rows`` tells how many there were.
    """
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(*(queue_by or (id_col,))).alias("ticket"),
        ).withColumn("slice", F.shiftrightunsigned("ticket", 64 - SLICE_BITS))
    )
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    sizes = sizes.join(weights, same(sizes, weights, ["source"]), "left").select(sizes["source"], "source_size", "weight")
    targets = staged(source_targets(sizes, share, copies))
    earlier = W.partitionBy(slices["source"]).orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    slices = slices.join(targets, same(slices, targets, ["source"])).select(
        slices["source"], "slice", "source_size", "target", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    queue = W.partitionBy(rows["source"], rows["slice"]).orderBy("ticket", "id", "size").rowsBetween(W.unboundedPreceding, 0)
    queued = rows.join(slices, same(rows, slices, ["source", "slice"])).select(
        "id", rows["source"], "size", "ticket", "source_size", "target", F.sum("size").over(queue).alias("inside"), "before"
    )
    offers = queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    served = F.col("inside") + F.col("before") + F.col("copy") * F.col("source_size")
    finish = F.when(F.col("target") > 0, served / F.when(F.col("target") > 0, F.col("target")))
    offers = staged(
        offers.withColumn("finish", finish)
        .withColumn("tick", F.least(F.floor(F.col("finish") * TICKS), F.lit(LAST_TICK)))
        .drop("inside", "before")
    )
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    last = 0
    for r in sorted(offers.where("tick is not null").groupBy("tick").agg(F.sum("size").alias("words")).collect()):
        last = r["tick"]
        if r["words"] > budget:
            break
        budget -= r["words"]
        last += 1
    in_line = W.partitionBy("tick").orderBy("finish", "ticket", "id", "copy").rowsBetween(W.unboundedPreceding, 0)
    edge = offers.where(F.col("tick") == last).withColumn("taken", F.sum("size").over(in_line) <= budget)
    rest = offers.where(~F.col("tick").eqNullSafe(F.lit(last))).withColumn("taken", F.coalesce(F.col("tick") < last, F.lit(False)))
    return (
        rest.unionByName(edge)
        .groupBy("id", "source", "size", "source_size", "target")
        .agg(F.sum(F.col("taken").cast("long")).alias("times"), F.count_if(F.col("copy") == 0).alias("rows"))
        .withColumnsRenamed({"id": id_col, "source": source_col})
    )
