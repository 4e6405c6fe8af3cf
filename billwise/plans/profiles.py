"""One profile per bill, joined from the bill lists and the sponsor and summary services.

The sponsors and summaries of a bill are brought down to one row per jurisdiction,
session and number first, so each join moves a bill once and never repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.functions import strip_spaces
from billwise.operators import latest_per_key
from billwise.plans.bills import service_sessions, src_bills
from billwise.plans.scorecards import matched_topics
from billwise.sources.responses import parse_summary_searches

BILL = ["jurisdiction", "session", "bill_key"]


def own_summaries(searches: DataFrame) -> DataFrame:
    """The summary of each bill, from the latest response with a hit that is this bill and has one.

    All hits of a response are considered; of several that are the bill, the first counts.
    """
    answers = parse_summary_searches(searches.select("request_id", "fetched_at", "http_status", "body"))
    hits = answers.select("request_id", "fetched_at", F.posexplode(F.when(F.col("usable"), F.col("bills"))).alias("place", "hit"))
    own = hits.where("hit.aiSummary is not null").select(
        F.col("hit.stateCode").alias("jurisdiction"),
        F.col("hit.sessionName").alias("session"),
        strip_spaces("hit.stateBillID").alias("bill_key"),
        "fetched_at",
        "request_id",
        (-F.col("place")).alias("earliest"),
        F.col("hit.aiSummary").alias("ai_summary"),
    )
    return latest_per_key(own.dropna(subset=BILL), BILL, ["fetched_at", "request_id", "earliest"], ["ai_summary"])


def bill_profiles(entries: DataFrame, flat_sponsorships: DataFrame, searches: DataFrame, topic_keywords: DataFrame) -> DataFrame:
    """Topics, sponsors, parties and summary of every bill of every session.

    A bill whose session lacks a name or its years, or that has no number, keeps its
    row with empty lists and no summary.
    """
    topics = {"topics": matched_topics(topic_keywords, F.col("title"), F.col("description"))}
    bills = src_bills(entries, columns=["requested_session", "bill_id", "number", "title", "status"], derived=topics)
    bills = bills.join(service_sessions(entries), "requested_session", "left").withColumn("bill_key", strip_spaces("number"))
    sponsors = (
        flat_sponsorships.withColumn("bill_key", strip_spaces("bill_number"))
        .dropna(subset=BILL)
        .groupBy(*BILL)
        .agg(F.collect_set("ocd_person_id").alias("sponsor_ids"), F.collect_set("party").alias("parties"))
    )

    def listed(name: str):
        return F.coalesce(F.sort_array(name), F.array().cast("array<string>")).alias(name)

    joined = bills.join(sponsors, BILL, "left").join(own_summaries(searches), BILL, "left")
    return joined.select(
        "requested_session", "bill_id", "jurisdiction", "session", "number", "title", "status",
        "topics", listed("sponsor_ids"), listed("parties"), "ai_summary",
    )
