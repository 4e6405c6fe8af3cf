"""Who joined and who left: sponsor lists of bills and members of committees over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.functions import strip_spaces
from billwise.operators import latest_per_key, mark_walked_pages
from billwise.sources.responses import parse_committee_pages, parse_sponsor_responses

BILL = ["jurisdiction", "session", "bill_key"]
WALK = ["jurisdiction", "chamber", "walk_id"]


def _sorted_ids(ids: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())))


def sponsor_sightings(responses: DataFrame) -> DataFrame:
    """(jurisdiction, session, fetched_at, request_id, bill_key, sponsors) for every bill that a usable response holds.

    ``sponsors`` are the sorted person ids of the bill's sponsorships there, possibly none.
    """
    columns = ["jurisdiction", "session", "fetched_at", "request_id"]
    parsed = parse_sponsor_responses(responses.select(*columns, "http_status", "body"))
    held = F.transform(
        F.filter("results", lambda r: r["identifier"].isNotNull()),
        lambda r: F.struct(
            strip_spaces(r["identifier"]).alias("bill_key"),
            F.coalesce(r["sponsorships"]["person"]["id"], F.array().cast("array<string>")).alias("ids"),
        ),
    )
    # A bill may occur twice in a response; its list is then what both say.
    lists = F.transform(
        F.array_distinct(F.transform(held, lambda h: h["bill_key"])),
        lambda key: F.struct(
            key.alias("bill_key"),
            _sorted_ids(F.flatten(F.transform(F.filter(held, lambda h: h["bill_key"] == key), lambda h: h["ids"]))).alias("sponsors"),
        ),
    )
    return parsed.select(*columns, F.explode(F.when(F.col("usable"), lists)).alias("seen")).select(*columns, "seen.*")


def sponsor_list_history(responses: DataFrame, rechecks: DataFrame) -> DataFrame:
    """Validity intervals of each bill's sponsor list, with who joined and who left at each change.

    A bill's sightings are ordered by fetch time; of several at one time the
    greatest request id counts, then the recheck. Equal lists in a row form one interval. The window holds one bill's
    sightings, a few per year.
    """
    sightings = sponsor_sightings(responses).withColumn("again", F.lit(False)).unionByName(
        sponsor_sightings(rechecks).withColumn("again", F.lit(True))
    )
    lists = latest_per_key(sightings, [*BILL, "fetched_at"], ["request_id", "again"], ["sponsors"])
    in_time = Window.partitionBy(*BILL).orderBy("fetched_at")
    changes = lists.withColumn("before", F.lag("sponsors").over(in_time)).where(~F.col("before").eqNullSafe(F.col("sponsors")))
    before = F.coalesce("before", F.array().cast("array<string>"))
    return changes.select(
        *BILL,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
        "sponsors",
        F.array_except("sponsors", before).alias("joined_ids"),
        F.array_except(before, F.col("sponsors")).alias("left_ids"),
    )


def complete_walks(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The complete page walks, numbered in time within their scope, and the pages that count in them.

    A walk is complete when its pages follow each other without a failure up to
    one with an empty list.
    """
    latest = latest_per_key(pages, [*WALK, "page"], ["fetched_at", "request_id"], ["fetched_at", "http_status", "body"])
    parsed = parse_committee_pages(latest).withColumn("good", F.col("usable") & (F.size("results") > 0))
    marked = mark_walked_pages(parsed, WALK, "page", "good", "counted")
    walks = marked.groupBy(*WALK).agg(
        F.count_if("counted").alias("counted"),
        F.min(F.when(F.col("usable") & (F.size("results") == 0), F.col("page"))).alias("end"),
        F.min(F.when(F.col("page") == 1, F.col("fetched_at"))).alias("began"),
    )
    in_time = Window.partitionBy("jurisdiction", "chamber").orderBy("began", "walk_id")
    walks = walks.where("end = counted + 1").select(
        *WALK,
        F.row_number().over(in_time).alias("place"),
        F.lag("walk_id").over(in_time).alias("earlier"),
        F.lead("walk_id").over(in_time).alias("later"),
    )
    return walks, marked.where("counted")


def committee_membership_changes(pages: DataFrame) -> DataFrame:
    """Members who joined or left each committee between one complete walk and the next.

    People and committees are told apart by id, so new names, roles and repeats
    change nothing. A change is found by looking at the same membership in the
    neighbouring walks, without comparing whole walks.
    """
    walks, counted = complete_walks(pages)
    committees = counted.select(*WALK, F.explode("results").alias("c"))
    memberships = committees.select(*WALK, "c.id", "c.name", F.explode("c.memberships.person").alias("person"))
    members = (
        memberships.where("id is not null and person.id is not null")
        .groupBy(*WALK, F.col("id").alias("committee_id"), F.col("person.id").alias("member_id"))
        .agg(F.min("name").alias("committee_name"), F.min("person.name").alias("member_name"))
        .join(walks, WALK)
    )
    same = Window.partitionBy("jurisdiction", "chamber", "committee_id", "member_id").orderBy("place")
    joined = F.col("earlier").isNotNull() & ~F.lag("place").over(same).eqNullSafe(F.col("place") - 1)
    left = F.col("later").isNotNull() & ~F.lead("place").over(same).eqNullSafe(F.col("place") + 1)

    def change(name: str, happened: Column, previous: str, walk: str) -> Column:
        return F.when(happened, F.struct(F.col(previous).alias("previous_walk_id"), F.col(walk).alias("walk_id"), F.lit(name).alias("change")))

    changes = F.filter(F.array(change("joined", joined, "earlier", "walk_id"), change("left", left, "walk_id", "later")), lambda c: c.isNotNull())
    found = members.withColumn("changes", changes).withColumn("c", F.explode("changes"))
    return found.select(
        "jurisdiction", "chamber", "c.previous_walk_id", "c.walk_id", "committee_id", "member_id", "c.change", "committee_name", "member_name"
    )
