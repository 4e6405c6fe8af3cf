"""Committee membership tables built from landed committee pages.

The committee service is paged per jurisdiction and chamber. A walk counts
pages 1, 2, ... until the first page that is missing, failed, unparseable or
empty; pages after a gap never count even if they were landed. The latest
landed row per page is chosen first (a grouped ``max_by`` that carries the
body), then only the chosen bodies are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise import config
from billwise.operators import latest_per_key, mark_walked_pages, walk_summary
from billwise.sources.responses import parse_committee_pages

SCOPE = ("jurisdiction", "chamber")


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest landed row per (jurisdiction, chamber, page), parsed, with ``good``.

    ``good``: status 200, a body holding a results list, and that list non-empty.
    """
    latest = latest_per_key(
        pages,
        [*SCOPE, "page"],
        ["fetched_at", "request_id"],
        ["request_id", "fetched_at", "http_status", "body"],
    )
    parsed = parse_committee_pages(latest)
    return parsed.withColumn("good", F.col("usable") & (F.size("results") > 0))


def walked_pages(pages: DataFrame) -> DataFrame:
    """Latest page rows with ``counted``: inside the unbroken walk of good pages."""
    return mark_walked_pages(latest_pages(pages), SCOPE, "page", "good", "counted")


def flatten_all_committee_memberships(pages: DataFrame) -> DataFrame:
    """One row per membership with a person, on the walked pages of every scope."""
    counted = walked_pages(pages).where("counted")
    committees = counted.select(*SCOPE, "page", F.explode("results").alias("c"))
    members = committees.select(
        *SCOPE, "page", "c.id", "c.name", F.explode("c.memberships").alias("m")
    ).where(F.col("m.person").isNotNull())
    return members.select(
        *SCOPE,
        F.col("page").cast("int").alias("page"),
        F.col("id").alias("committee_id"),
        F.col("name").alias("committee_name"),
        F.col("m.person.id").alias("member_id"),
        F.col("m.person.name").alias("member_name"),
        F.col("m.role").alias("role"),
    )


def allowlisted(memberships: DataFrame, allowlist: DataFrame, topic: str) -> DataFrame:
    """Memberships whose committee name is on the topic's allow-list for the same chamber.

    Names are compared exactly. The allow-list is a fixed reference table; its
    rows for one topic are joined as a semi-join, which the planner turns into
    a broadcast because the side is a few rows.
    """
    allowed = allowlist.where(F.col("topic") == F.lit(topic)).select("chamber", "committee_name").distinct()
    return memberships.join(allowed, ["chamber", "committee_name"], "left_semi")


def stage_committee_members(
    pages: DataFrame,
    allowlist: DataFrame,
    jurisdiction: str = config.DEFAULT_STATE,
    topic: str = config.DEFAULT_TOPIC,
) -> DataFrame:
    """Members of the allow-listed topic committees of one jurisdiction."""
    scoped = pages.where(F.col("jurisdiction") == F.lit(jurisdiction))
    members = allowlisted(flatten_all_committee_memberships(scoped), allowlist, topic)
    return members.select("committee_name", "member_name", "chamber")


def committee_memberships_rejects(pages: DataFrame) -> DataFrame:
    """Latest page rows that failed or did not parse, and memberships without a person."""
    latest = latest_pages(pages)
    bad_pages = latest.where(~F.col("usable")).select(
        *SCOPE,
        "page",
        "request_id",
        F.when(F.col("http_status") != 200, F.lit("http_error")).otherwise(F.lit("malformed")).alias("reason"),
    )
    counted = mark_walked_pages(latest, SCOPE, "page", "good", "counted").where("counted")
    no_person = (
        counted.select(*SCOPE, "page", "request_id", F.explode("results").alias("c"))
        .select(*SCOPE, "page", "request_id", F.explode("c.memberships").alias("m"))
        .where(F.col("m.person").isNull())
        .select(*SCOPE, "page", "request_id", F.lit("no_person").alias("reason"))
    )
    return bad_pages.unionByName(no_person)


def committee_sizes(memberships: DataFrame) -> DataFrame:
    """Per committee: membership rows, distinct members and chairs."""
    return memberships.groupBy(*SCOPE, "committee_name").agg(
        F.count(F.lit(1)).alias("memberships"),
        F.count_distinct("member_id").alias("distinct_members"),
        F.count_if(F.col("role") == F.lit("Chair")).alias("chairs"),
    )


def influence_scores_all_jurisdictions(
    memberships: DataFrame, allowlist: DataFrame, topic: str = config.DEFAULT_TOPIC
) -> DataFrame:
    """Per (jurisdiction, member name): allow-listed memberships and their sorted committees."""
    members = allowlisted(memberships, allowlist, topic)
    return members.groupBy("jurisdiction", "member_name").agg(
        F.count(F.lit(1)).alias("score"),
        F.sort_array(F.collect_list("committee_name")).alias("committees"),
    )


def members_missing_from_roster(memberships: DataFrame, roster: DataFrame) -> DataFrame:
    """Committee member ids with no roster row."""
    ids = roster.select(F.col("id").alias("member_id")).where(F.col("member_id").isNotNull())
    people = memberships.where(F.col("member_id").isNotNull()).join(ids, "member_id", "left_anti")
    return people.groupBy("jurisdiction", "member_id").agg(
        F.min("member_name").alias("any_name"), F.count(F.lit(1)).alias("memberships")
    )


def resume_committee_walk(pages: DataFrame) -> DataFrame:
    """Per scope: pages counted, the next page to request and whether the walk finished.

    The walk is complete when the next page's latest row is usable with an
    empty results list (the service's end marker).
    """
    marked = walked_pages(pages)
    summary = walk_summary(marked, SCOPE, "page", "counted")
    end_marker = marked.select(
        *SCOPE,
        F.col("page").alias("next_page"),
        (F.col("usable") & (F.size("results") == 0)).alias("_end"),
    )
    joined = summary.join(end_marker, [*SCOPE, "next_page"], "left")
    status = F.when(F.coalesce(F.col("_end"), F.lit(False)), F.lit("complete")).otherwise(F.lit("incomplete"))
    return joined.select(*SCOPE, "pages_counted", "next_page", status.alias("status"))


def champion_committee_overlap(
    staged_sponsors: DataFrame,
    memberships: DataFrame,
    allowlist: DataFrame,
    jurisdiction: str = config.DEFAULT_STATE,
    topic: str = config.DEFAULT_TOPIC,
) -> DataFrame:
    """Per person id: sponsorships of the staged topic bills next to allow-listed committee seats.

    The top-sponsor and influence reports join people by exact name; this
    joins by person id instead, so a sponsor spelled differently in the
    sponsor and committee services still meets their committee seats. People
    who only sponsor or only sit on committees appear with zeros on the other
    side. Both sides are aggregated per person before the join, so the join
    sees one row per person on each side.
    """
    sponsored = (
        staged_sponsors.where(F.col("ocd_person_id").isNotNull())
        .groupBy("ocd_person_id")
        .agg(
            F.count(F.lit(1)).alias("topic_sponsorships"),
            F.count_distinct("bill_number").alias("topic_bills"),
            F.min("sponsor_name").alias("_sponsor_name"),
        )
    )
    seats = (
        allowlisted(memberships.where(F.col("jurisdiction") == F.lit(jurisdiction)), allowlist, topic)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("topic_memberships"),
            F.sort_array(F.collect_set("committee_name")).alias("topic_committees"),
            F.min("member_name").alias("_member_name"),
        )
    )
    joined = sponsored.join(seats, sponsored.ocd_person_id == seats.member_id, "full_outer")
    return joined.select(
        F.coalesce("ocd_person_id", "member_id").alias("ocd_person_id"),
        F.coalesce("_sponsor_name", "_member_name").alias("name"),
        F.coalesce("topic_sponsorships", F.lit(0)).cast("bigint").alias("topic_sponsorships"),
        F.coalesce("topic_bills", F.lit(0)).cast("bigint").alias("topic_bills"),
        F.coalesce("topic_memberships", F.lit(0)).cast("bigint").alias("topic_memberships"),
        F.coalesce("topic_committees", F.array().cast("array<string>")).alias("topic_committees"),
    )
