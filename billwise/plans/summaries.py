"""Bill summary tables built from landed summary-service searches.

A search is keyed by (state, search text). Searches fail with 429 and are
retried later; the latest search whose body parses is trusted, and its first
hit supplies the ready-made summary. The first hit is trusted without
checking that it is the same bill; ``summary_hit_mismatches`` reports where
it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise import config
from billwise.functions import strip_spaces
from billwise.operators import latest_per_key
from billwise.sources.responses import OK_STATUS, parse_summary_searches


def _hit_fields(searches: DataFrame) -> DataFrame:
    """Parsed searches reduced to what a key needs: answered flag and first hit."""
    cols = ["state_code", "search_text", "request_id", "fetched_at", "http_status", "body"]
    parsed = parse_summary_searches((searches.select(*cols)))
    hits = F.coalesce(F.size("bills"), F.lit(0))
    return parsed.select(
        "state_code",
        "search_text",
        "request_id",
        "fetched_at",
        "http_status",
        ((F.col("http_status") == OK_STATUS) & F.col("json_ok")).alias("answered"),
        hits.cast("int").alias("hits"),
        F.get("bills", 0)["stateBillID"].alias("hit_bill_number"),
        F.get("bills", 0)["aiSummary"].alias("ai_summary"),
    )


def first_summary_hits_all(searches: DataFrame) -> DataFrame:
    """Per (state, search text): the first hit of the latest answered search, if it has hits."""
    answered = _hit_fields(searches).where("answered")
    latest = latest_per_key(
        answered,
        ["state_code", "search_text"],
        ["fetched_at", "request_id"],
        ["hit_bill_number", "ai_summary", "hits"],
    )
    return latest.where(F.col("hits") > 0).select(
        "state_code", "search_text", "hit_bill_number", "ai_summary", "hits"
    )


def stage_bill_summaries_from(
    staged: DataFrame, searches: DataFrame, state: str = config.DEFAULT_STATE
) -> DataFrame:
    """Summary of the first search hit of each staged bill number (spaces kept)."""
    keys = staged.select(F.col("bill_number").alias("search_text")).where(
        F.col("search_text").isNotNull()
    ).distinct()
    # The first hit is chosen per search text, so restricting to the staged numbers after
    # the choice gives the same rows; the optimizer still pushes the semi-join below it.
    hits = first_summary_hits_all(searches.where(F.col("state_code") == F.lit(state)))
    staged_hits = hits.join(keys, "search_text", "left_semi")
    return staged_hits.select(F.col("search_text").alias("bill_number"), "ai_summary")


def summary_coverage_by_state(searches: DataFrame) -> DataFrame:
    """Per state: searched, answered, with hits and with a summary, counted by search text.

    One aggregation per (state, search text) picks the latest answered row
    (answered rows order above unanswered ones), then a second counts per
    state.
    """
    fields = _hit_fields(searches)
    has_summary = F.col("ai_summary").isNotNull() & (F.col("ai_summary") != F.lit(""))
    per_text = fields.groupBy("state_code", "search_text").agg(
        F.max(F.col("answered").cast("int")).alias("_answered"),
        F.max_by(
            F.struct((F.col("hits") > 0).alias("has_hits"), has_summary.alias("has_summary")),
            F.struct("answered", "fetched_at", "request_id"),
        ).alias("_latest"),
    )
    answered = F.col("_answered") == 1
    return per_text.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("searched"),
        F.count_if(answered).alias("answered"),
        F.count_if(answered & F.col("_latest.has_hits")).alias("with_hits"),
        F.count_if(answered & F.col("_latest.has_hits") & F.col("_latest.has_summary")).alias("with_summary"),
    )


def summary_hit_mismatches(first_hits: DataFrame) -> DataFrame:
    """First hits whose bill number differs from the search text, ignoring spaces and case."""
    norm_hit = F.upper(strip_spaces("hit_bill_number"))
    norm_text = F.upper(strip_spaces("search_text"))
    mismatch = F.col("hit_bill_number").isNull() | (norm_hit != norm_text)
    return first_hits.where(mismatch).select("state_code", "search_text", "hit_bill_number")


def pending_summary_searches(
    staged: DataFrame, searches: DataFrame, state: str = config.DEFAULT_STATE
) -> DataFrame:
    """Staged bill numbers without a successful search, with their attempts.

    A bill without a number cannot be searched and gives no key.
    """
    keys = staged.select(F.col("bill_number").alias("key")).where(F.col("key").isNotNull()).distinct()
    fields = _hit_fields(searches.where(F.col("state_code") == F.lit(state)))
    fields = fields.withColumnRenamed("search_text", "key").join(keys, "key", "left_semi")
    per_key = fields.groupBy("key").agg(
        F.count_distinct("request_id").alias("attempts"),
        F.max_by("http_status", F.struct("fetched_at", "request_id")).alias("last_status"),
        F.max(F.col("answered").cast("int")).alias("_done"),
    )
    return keys.join(per_key, "key", "left").where(F.coalesce(F.col("_done"), F.lit(0)) == 0).select(
        "key",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"),
    )
