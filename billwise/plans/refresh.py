"""Refresh jobs: rebuild stored tables in dependency order and report rows written.

Each table is replaced through the versioned ``TableStore``, so a table
switches to its new version only after a complete write and a failed step
leaves every table it has not yet replaced at its previous version. Each
later step reads the stored version of the tables it depends on, so shared
inputs (the staged bills feed three tables) are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise import config
from billwise.plans import bills, committees, master, reports, roster, sponsors, summaries
from billwise.plans.audit import quarantine_bad_responses
from billwise.sinks.tables import TableStore
from billwise.sources.landing import Landing

#: The tables of a full refresh, in the order in which they are built.
PIPELINE_TABLES = (
    "src_bills",
    "src_legislators",
    "stg_passed_bills",
    "stg_sponsors",
    "stg_committee_members",
    "stg_summaries",
    "report_top_sponsors",
    "report_passed_bills",
    "report_influence_scores",
)

ROW_COUNT_SCHEMA = "table_name string, row_count bigint"


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, ROW_COUNT_SCHEMA)


def quarantine_responses(land: Landing, store: TableStore, service: str) -> None:
    """Store the unusable responses of one service."""
    rejects = quarantine_bad_responses(land).where(F.col("service") == service)
    store.write(f"quarantine_{service}_responses", rejects)


def sponsor_entry_quarantine(staged: DataFrame, land: Landing) -> DataFrame:
    """Sponsorship entries of the staged bills that lack a person or a current role."""
    return sponsors.sponsor_entry_rejects_for_keys(staged, land.sponsor_responses).selectExpr(
        "'sponsors' AS service", "request_id", "bill_number AS detail", "reason"
    )


def member_quarantine(land: Landing, jurisdiction: str = config.DEFAULT_STATE) -> DataFrame:
    """Committee memberships of one jurisdiction that cannot be used."""
    pages = land.committee_pages.where(F.col("jurisdiction") == jurisdiction)
    return committees.committee_memberships_rejects(pages).selectExpr(
        "'committees' AS service", "request_id", "concat_ws('/', jurisdiction, chamber, page) AS detail", "reason"
    )


def full_refresh(land: Landing, store: TableStore) -> DataFrame:
    """Rebuild the nine source, staging and reporting tables; return rows written per table.

    Rejected responses and entries are written to ``quarantine_responses``
    and ``quarantine_entries`` alongside.
    """
    counts: list[tuple[str, int]] = []

    def put(name: str, df: DataFrame) -> DataFrame:
        stored = store.replace_and_read(name, df)
        counts.append((name, stored.count()))
        return stored

    src_bills = put("src_bills", bills.src_bills(land.bill_entries))
    src_legislators = put("src_legislators", roster.build_src_legislators(land.roster))
    staged = put("stg_passed_bills", bills.passed_topic_from_source(src_bills))
    stg_sponsors = put("stg_sponsors", sponsors.stage_bill_sponsors_from(staged, land.sponsor_responses))
    stg_members = put(
        "stg_committee_members",
        committees.stage_committee_members(land.committee_pages, land.committee_allowlist),
    )
    stg_summaries = put("stg_summaries", summaries.stage_bill_summaries_from(staged, land.summary_searches))
    put("report_top_sponsors", reports.report_top_sponsors(stg_sponsors, src_legislators))
    put("report_passed_bills", reports.report_passed_bills(staged, stg_summaries))
    put("report_influence_scores", reports.report_influence_scores(stg_members, src_legislators))

    store.write("quarantine_responses", quarantine_bad_responses(land))
    store.write("quarantine_entries", sponsor_entry_quarantine(staged, land).unionByName(member_quarantine(land)))
    return _counts(land.spark, counts)


def refresh_all_sessions(land: Landing, store: TableStore) -> DataFrame:
    """Rebuild the seven all-jurisdiction, all-session tables; return rows written per table."""
    counts: list[tuple[str, int]] = []

    def put(name: str, df: DataFrame) -> DataFrame:
        stored = store.replace_and_read(name, df)
        counts.append((name, stored.count()))
        return stored

    put("merge_bill_master", master.master_table(master.master_state(land.bill_entries)))
    put("passed_topic_bills_all_sessions", bills.passed_topic_bills_all_sessions(land.bill_entries))
    flat_sponsors = put("flatten_all_sponsorships", sponsors.flatten_all_sponsorships(land.sponsor_responses))
    flat_members = put(
        "flatten_all_committee_memberships", committees.flatten_all_committee_memberships(land.committee_pages)
    )
    put("first_summary_hits_all", summaries.first_summary_hits_all(land.summary_searches))
    put("top_sponsors_per_session", sponsors.top_sponsors_per_session(flat_sponsors))
    put(
        "influence_scores_all_jurisdictions",
        committees.influence_scores_all_jurisdictions(flat_members, land.committee_allowlist),
    )
    return _counts(land.spark, counts)


def replace_source_bills(land: Landing, store: TableStore, name: str = "src_bills") -> DataFrame:
    """Atomically replace the source bill table with a fresh build and return it as stored."""
    return store.replace_and_read(name, bills.src_bills(land.bill_entries))


def upsert_bill_master(store: TableStore, entries: DataFrame, name: str = "bill_master_state") -> DataFrame:
    """Merge a batch of landed bill entries into the stored master state; return the master table."""
    update = master.master_state(entries)
    state = master.merge_states(store.read(name), update) if store.exists(name) else update
    return master.master_table(store.replace_and_read(name, state))
