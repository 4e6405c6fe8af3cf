"""The scheduled run: request what is missing, land it, rebuild every table.

Requests go out in portions, each of which is landed before the next one starts.
A run that stops loses one portion at most; the next run finds in the landing
tables what has been answered and requests only the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise import config
from billwise.plans.bills import stage_passed_topic_bills
from billwise.plans.committees import resume_committee_walk
from billwise.plans.refresh import full_refresh
from billwise.plans.sponsors import pending_sponsor_lookups, plan_sponsor_batches
from billwise.plans.summaries import pending_summary_searches
from billwise.sinks.tables import TableStore, checkpoint_root
from billwise.sources.landing import COMMITTEE_PAGES, SPONSOR_RESPONSES, SUMMARY_SEARCHES, GrowingLanding
from billwise.sources.remote import Pacing, Transport, crawl_pages, fetch_batches, fetch_per_key

CHAMBERS = ("lower", "upper")
PORTION = 1_000


def _as_planned(requests: DataFrame) -> DataFrame:
    return requests


@dataclass(frozen=True)
class Service:
    """A web service: how to call it and how often.

    ``prepare`` may add columns to the planned requests, which the transport then finds in each.
    """

    transport: Transport
    pacing: Pacing = Pacing()
    prepare: Callable[[DataFrame], DataFrame] = _as_planned


@dataclass(frozen=True)
class Services:
    sponsors: Service
    summaries: Service
    committees: Service


def _no_report(table: str, portion: int, portions: int) -> None:
    pass


def _land_in_portions(
    land: GrowingLanding,
    table: str,
    requests: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    portion: int,
    report: Callable[[str, int, int], None],
) -> None:
    """Send ``requests`` some ``portion`` at a time and land the answers of each before the next."""
    checkpoint_root(requests.sparkSession)
    # What is missing changes with every portion that lands, so the plan is fixed first.
    requests = requests.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    portions = ceil(requests.count() / portion)
    for k in range(portions):
        part = requests.where(F.pmod(F.xxhash64("_place"), F.lit(portions)) == k).drop("_place")
        land.land(table, fetch(part))
        report(table, k + 1, portions)


def fetch_missing(
    land: GrowingLanding,
    services: Services,
    jurisdiction: str = config.DEFAULT_STATE,
    portion: int = PORTION,
    report: Callable[[str, int, int], None] = _no_report,
) -> None:
    """Request and land what the staged passed topic bills and the committee walks still lack.

    Keys with a landed success are not requested again, nor are complete walks;
    an interrupted walk goes on at the page where it ended. Failures are landed
    too. ``report`` is told the table and the portion after each landing.
    """
    staged = stage_passed_topic_bills(land.bill_entries)
    tasks = land.spark.sparkContext.defaultParallelism

    keys = pending_sponsor_lookups(staged, land.sponsor_responses).select(F.col("key").alias("bill_number"))
    service = services.sponsors
    _land_in_portions(
        land, SPONSOR_RESPONSES, service.prepare(plan_sponsor_batches(keys)),
        lambda part: fetch_batches(part, service.transport, pacing=service.pacing, tasks=tasks), portion, report,
    )

    texts = pending_summary_searches(staged, land.summary_searches).select(F.col("key").alias("search_text"))
    searches = services.summaries
    _land_in_portions(
        land, SUMMARY_SEARCHES, searches.prepare(texts),
        lambda part: fetch_per_key(part, searches.transport, pacing=searches.pacing, tasks=tasks), portion, report,
    )

    scopes = land.spark.createDataFrame([(jurisdiction, c) for c in CHAMBERS], "jurisdiction string, chamber string")
    walked = scopes.join(resume_committee_walk(land.committee_pages), ["jurisdiction", "chamber"], "left")
    open_walks = walked.where("status is null or status != 'complete'")
    open_walks = open_walks.select("jurisdiction", "chamber", F.coalesce("next_page", F.lit(1)).alias("next_page"))
    pages = services.committees
    _land_in_portions(
        land, COMMITTEE_PAGES, pages.prepare(open_walks),
        lambda part: crawl_pages(part, pages.transport, pacing=pages.pacing, tasks=len(CHAMBERS)), portion, report,
    )


def fetch_and_refresh(
    land: GrowingLanding,
    store: TableStore,
    services: Services,
    portion: int = PORTION,
    report: Callable[[str, int, int], None] = _no_report,
) -> DataFrame:
    """Request what is missing, then rebuild the nine pipeline tables; rows written per table.

    Started again after a stop, it goes on with what has not been answered.
    """
    fetch_missing(land, services, portion=portion, report=report)
    return full_refresh(land, store)
