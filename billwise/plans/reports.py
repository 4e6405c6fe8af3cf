"""Reporting tables, their served reads and their display renderings.

Three reports answer: who sponsored the most passed topic bills, which topic
bills passed and what they do, and who sits on the most topic committees.
The top-k cut happens before the roster join, so the join sees ten rows; the
influence report computes score and committee list in one aggregation (one
shuffle) instead of two aggregations joined back together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise import config
from billwise.functions import (
    bill_label,
    display_default,
    list_or_default,
    mail_link,
    map_search_link,
)
from billwise.operators import sort_columns
from billwise.plans.bills import stage_passed_topic_bills
from billwise.plans.committees import stage_committee_members
from billwise.plans.roster import build_src_legislators, roster_for
from billwise.plans.sponsors import stage_bill_sponsors, top_sponsor_groups
from billwise.plans.summaries import first_summary_hits_all
from billwise.sources.landing import Landing

PROFILE = list(config.PROFILE_COLUMNS)

TOP_SPONSOR_COLUMNS = (
    "sponsor_name",
    "party",
    "climate_bills_passed",
    "district",
    "chamber",
    *PROFILE,
)
PASSED_BILL_COLUMNS = ("bill_number", "title", "last_action_date", "ai_summary")
INFLUENCE_COLUMNS = (
    "member_name",
    "climate_influence_score",
    "climate_committees",
    "party",
    "district",
    "chamber",
    *PROFILE,
)


def _roster_side(src_legislators: DataFrame, jurisdiction: str, with_party: bool) -> DataFrame:
    cols = [F.col("name").alias("_name")]
    if with_party:
        cols.append(F.col("current_party").alias("party"))
    cols += [
        F.col("current_district").alias("district"),
        F.col("current_chamber").alias("chamber"),
        *[F.col(c) for c in PROFILE],
    ]
    return roster_for(src_legislators, jurisdiction).select(*cols)


def report_top_sponsors(
    staged_sponsors: DataFrame,
    src_legislators: DataFrame,
    jurisdiction: str = config.DEFAULT_STATE,
    k: int = config.TOP_K,
) -> DataFrame:
    """The ``k`` sponsor groups with most staged sponsorships, with roster profiles.

    Each roster row with the exact sponsor name gives one row (namesakes fan
    out); an unmatched sponsor keeps one row with null profile fields.
    """
    top = top_sponsor_groups(staged_sponsors, k)
    roster = _roster_side(src_legislators, jurisdiction, with_party=False)
    joined = top.join(roster, top.sponsor_name == roster._name, "left")
    return joined.select(
        "sponsor_name",
        "party",
        F.col("n").alias("climate_bills_passed"),
        "district",
        "chamber",
        *PROFILE,
    )


def report_passed_bills(staged_bills: DataFrame, staged_summaries: DataFrame) -> DataFrame:
    """Each staged bill with its summary, or null when it has none."""
    summaries = staged_summaries.select(F.col("bill_number").alias("_bn"), "ai_summary")
    joined = staged_bills.join(summaries, staged_bills.bill_number == summaries._bn, "left")
    return joined.select("bill_number", "title", "last_action_date", "ai_summary")


def report_influence_scores(
    staged_members: DataFrame,
    src_legislators: DataFrame,
    jurisdiction: str = config.DEFAULT_STATE,
) -> DataFrame:
    """Every member of the allow-listed committees with score, committee list and profile.

    The score counts membership rows across chambers, duplicates included; the
    list is sorted and keeps duplicates; the null name gets a score and a null
    list.
    """
    scores = staged_members.groupBy("member_name").agg(
        F.count(F.lit(1)).alias("climate_influence_score"),
        F.sort_array(F.collect_list("committee_name")).alias("_committees"),
    )
    scores = scores.withColumn(
        "climate_committees", F.when(F.col("member_name").isNotNull(), F.col("_committees"))
    )
    roster = _roster_side(src_legislators, jurisdiction, with_party=True)
    joined = scores.join(roster, scores.member_name == roster._name, "left")
    return joined.select(*INFLUENCE_COLUMNS)


def landed_top_sponsors(land: Landing) -> DataFrame:
    """The top-sponsor report straight from the landing tables."""
    staged = stage_bill_sponsors(land.bill_entries, land.sponsor_responses)
    return report_top_sponsors(staged, build_src_legislators(land.roster))


def landed_passed_bills(land: Landing) -> DataFrame:
    """The passed-bill report straight from the landing tables.

    The left join keeps only staged bill numbers, so the state's first hits can be
    joined directly; the staged bills are then computed once.
    """
    searches = land.summary_searches.where(F.col("state_code") == F.lit(config.DEFAULT_STATE))
    hits = first_summary_hits_all(searches).select(F.col("search_text").alias("bill_number"), "ai_summary")
    return report_passed_bills(stage_passed_topic_bills(land.bill_entries), hits)


def landed_influence_scores(land: Landing) -> DataFrame:
    """The influence report straight from the landing tables."""
    members = stage_committee_members(land.committee_pages, land.committee_allowlist)
    return report_influence_scores(members, build_src_legislators(land.roster))


def read_top_sponsors(report: DataFrame, limit: int = config.TOP_SPONSORS_READ_CAP) -> DataFrame:
    """The top-sponsor report by count, descending, at most ``limit`` rows."""
    order = [F.col("climate_bills_passed").desc(), *sort_columns(["sponsor_name", "party", "district", "email"])]
    return report.orderBy(*order).limit(limit)


def read_recent_bills(report: DataFrame, limit: int = config.RECENT_BILLS_READ_CAP) -> DataFrame:
    """The passed-bill report newest first (dates compared as text), at most ``limit`` rows."""
    order = [F.col("last_action_date").desc_nulls_last(), F.col("bill_number").asc_nulls_last()]
    return report.orderBy(*order).limit(limit)


def read_top_influencers(report: DataFrame, limit: int = config.TOP_INFLUENCERS_READ_CAP) -> DataFrame:
    """The highest-scoring committee members, at most ``limit`` rows."""
    order = [
        F.col("climate_influence_score").desc(),
        *sort_columns(["member_name", "district", "email"]),
    ]
    return report.orderBy(*order).limit(limit)


_DEFAULTED = ("party", "district", "chamber", "gender", "birth_date", "district_voice")


def bill_cards(report: DataFrame) -> DataFrame:
    """Display fields of the passed-bill report."""
    return report.select(
        "bill_number",
        bill_label("bill_number", "title").alias("label"),
        display_default("last_action_date").alias("last_action_date_text"),
        display_default("ai_summary", config.NO_SUMMARY_TEXT).alias("summary_text"),
    )


def champion_cards(report: DataFrame) -> DataFrame:
    """Display fields of the top-sponsor report, with mail and map-search links."""
    return report.select(
        "sponsor_name",
        display_default("party").alias("party"),
        "climate_bills_passed",
        *[display_default(c).alias(c) for c in _DEFAULTED[1:]],
        mail_link("email").alias("email_link"),
        map_search_link("district_address").alias("map_link"),
    )


def influencer_cards(report: DataFrame) -> DataFrame:
    """Display fields of the influence report, listing committees or a default line."""
    return report.select(
        "member_name",
        "climate_influence_score",
        list_or_default("climate_committees").alias("committees_text"),
        *[display_default(c).alias(c) for c in _DEFAULTED],
        mail_link("email").alias("email_link"),
        map_search_link("district_address").alias("map_link"),
    )


def json_records(df: DataFrame, label: str) -> DataFrame:
    """Each row as one JSON object with explicit nulls; floating NaN becomes null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
        cols.append(c.alias(f.name))
    record = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select(F.lit(label).alias("report"), record.alias("record"))


def export_reports_json(top_sponsors: DataFrame, passed_bills: DataFrame, influence: DataFrame) -> DataFrame:
    """The three reports as labelled JSON records."""
    return (
        json_records(top_sponsors, "top_sponsors")
        .unionByName(json_records(passed_bills, "passed_bills"))
        .unionByName(json_records(influence, "influence"))
    )
