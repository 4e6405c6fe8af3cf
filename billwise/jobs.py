"""Runnable jobs: each takes a Spark session and a landing folder.

Every job reads the landing tables it needs from ``landing`` (a folder with
one Parquet table per name). Jobs that build a source, staging, report, history
or quarantine table replace it in the store under ``store_root`` (by default one
for each landing folder, under the session's warehouse folder) and return the
stored rows. Refresh, stream, graph and learning jobs run as they are called too. All
others return a lazy DataFrame. Parameters default to the pipeline's defaults
in ``billwise.config``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise import config
from billwise.operators import read_ordered
from billwise.plans import (
    audit,
    bills,
    changes,
    checks,
    classifier,
    committees,
    copies,
    identity,
    lookups,
    master,
    network,
    profiles,
    refresh,
    reports,
    roster,
    scorecard_history,
    scorecards,
    similarity,
    sketches,
    sponsors,
    summaries,
    topics,
)
from billwise.sinks.exports import write_json_lines
from billwise.sinks.tables import TableStore, default_store_root, fresh_run_folder
from billwise.streaming import landings
from billwise.sources.landing import COMMITTEE_WALKS, SPONSOR_RECHECKS, Landing


def _land(spark: SparkSession, landing: str) -> Landing:
    return Landing(spark, landing)


def _store(spark: SparkSession, landing: str, store_root: str | None) -> TableStore:
    return TableStore(spark, store_root or default_store_root(spark, landing))


# Source tables


def build_src_bills(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Source bill table: latest snapshot per session, bill entries only, status as integer."""
    table = bills.src_bills(_land(spark, landing).bill_entries)
    return _store(spark, landing, store_root).replace_and_read("src_bills", table)


def build_src_legislators(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Source legislator table: placeholders nulled, image URLs canonicalised."""
    table = roster.build_src_legislators(_land(spark, landing).roster)
    return _store(spark, landing, store_root).replace_and_read("src_legislators", table)


# Staging tables


def stage_passed_topic_bills(
    spark: SparkSession,
    landing: str,
    session: int = config.DEFAULT_SESSION,
    state: str = config.DEFAULT_STATE,
    keywords=config.CLIMATE_KEYWORDS,
    store_root: str | None = None,
) -> DataFrame:
    """Passed bills of one session that mention a topic keyword."""
    table = bills.stage_passed_topic_bills(_land(spark, landing).bill_entries, session, state, keywords)
    return _store(spark, landing, store_root).replace_and_read("stg_passed_bills", table)


def stage_bill_sponsors(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Sponsorships of the staged passed topic bills; unusable responses and entries go to quarantine tables."""
    land, store = _land(spark, landing), _store(spark, landing, store_root)
    staged = stage_passed_topic_bills(spark, landing, store_root=store_root)
    refresh.quarantine_responses(land, store, "sponsors")
    store.write("quarantine_sponsors_entries", refresh.sponsor_entry_quarantine(staged, land))
    return store.replace_and_read("stg_sponsors", sponsors.stage_bill_sponsors_from(staged, land.sponsor_responses))


def stage_committee_members(
    spark: SparkSession,
    landing: str,
    jurisdiction: str = config.DEFAULT_STATE,
    topic: str = config.DEFAULT_TOPIC,
    store_root: str | None = None,
) -> DataFrame:
    """Members of the allow-listed topic committees of one jurisdiction; what cannot be used goes to quarantine tables."""
    land, store = _land(spark, landing), _store(spark, landing, store_root)
    refresh.quarantine_responses(land, store, "committees")
    store.write("quarantine_committees_entries", refresh.member_quarantine(land, jurisdiction))
    table = committees.stage_committee_members(land.committee_pages, land.committee_allowlist, jurisdiction, topic)
    return store.replace_and_read("stg_committee_members", table)


def stage_bill_summaries(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """First-hit summaries of the staged passed topic bills; unusable responses go to a quarantine table."""
    land, store = _land(spark, landing), _store(spark, landing, store_root)
    refresh.quarantine_responses(land, store, "summaries")
    staged = bills.stage_passed_topic_bills(land.bill_entries)
    return store.replace_and_read("stg_summaries", summaries.stage_bill_summaries_from(staged, land.summary_searches))


# Reports


def report_top_sponsors(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Top ten sponsor groups of passed topic bills with roster profiles (flagship report)."""
    report = reports.landed_top_sponsors(_land(spark, landing))
    return _store(spark, landing, store_root).replace_and_read("report_top_sponsors", report)


def report_passed_bills(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Staged passed topic bills with their summaries."""
    report = reports.landed_passed_bills(_land(spark, landing))
    return _store(spark, landing, store_root).replace_and_read("report_passed_bills", report)


def report_influence_scores(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Members of allow-listed topic committees scored by membership count."""
    report = reports.landed_influence_scores(_land(spark, landing))
    return _store(spark, landing, store_root).replace_and_read("report_influence_scores", report)


# Reads of the reports. They serve the stored report of the landing folder and never write; where none is
# stored yet, the report is computed for the read.


def _top_sponsors(spark: SparkSession, landing: str, store_root: str | None) -> DataFrame:
    store = _store(spark, landing, store_root)
    return store.read_or("report_top_sponsors", lambda: reports.landed_top_sponsors(_land(spark, landing)))


def _passed_bills(spark: SparkSession, landing: str, store_root: str | None) -> DataFrame:
    store = _store(spark, landing, store_root)
    return store.read_or("report_passed_bills", lambda: reports.landed_passed_bills(_land(spark, landing)))


def _influence_scores(spark: SparkSession, landing: str, store_root: str | None) -> DataFrame:
    store = _store(spark, landing, store_root)
    return store.read_or("report_influence_scores", lambda: reports.landed_influence_scores(_land(spark, landing)))


def read_top_sponsors(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Served top-sponsor report, by count, at most 500 rows."""
    return reports.read_top_sponsors(_top_sponsors(spark, landing, store_root))


def read_recent_bills(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Served passed-bill report, newest first, at most 1,000 rows."""
    return reports.read_recent_bills(_passed_bills(spark, landing, store_root))


def read_top_influencers(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Served influence report, top ten members."""
    return reports.read_top_influencers(_influence_scores(spark, landing, store_root))


def read_table_ordered(
    spark: SparkSession,
    landing: str,
    order=("current_chamber", "name", "id"),
    limit: int | None = 1000,
) -> DataFrame:
    """Generic ordered, limited read, applied to the source legislator table."""
    return read_ordered(roster.build_src_legislators(_land(spark, landing).roster), order, limit)


def bill_cards(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Display fields of the passed-bill report."""
    return reports.bill_cards(_passed_bills(spark, landing, store_root))


def champion_cards(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Display fields of the top-sponsor report."""
    return reports.champion_cards(_top_sponsors(spark, landing, store_root))


def influencer_cards(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Display fields of the influence report."""
    return reports.influencer_cards(_influence_scores(spark, landing, store_root))


def export_reports_json(
    spark: SparkSession, landing: str, output: str | None = None, store_root: str | None = None
) -> DataFrame:
    """The three reports as JSON records, written as one JSON Lines folder per report and read back.

    ``output`` must not exist yet; without it, a new folder under the checkpoint folder is used.
    """
    records = reports.export_reports_json(
        _top_sponsors(spark, landing, store_root),
        _passed_bills(spark, landing, store_root),
        _influence_scores(spark, landing, store_root),
    )
    output = output or fresh_run_folder(spark, "exports", "reports")
    write_json_lines(records, output)
    return spark.read.text(output).select("report", F.col("value").alias("record"))


# All-session and all-jurisdiction tables


def passed_topic_bills_all_sessions(spark: SparkSession, landing: str) -> DataFrame:
    """Passed topic bills of every landed session."""
    return bills.passed_topic_bills_all_sessions(_land(spark, landing).bill_entries)


def merge_bill_master(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Merge the landed bill entries into the bill master table: the latest known version of every bill.

    Every landing folder has one lasting master table. Late and repeated snapshots change nothing.
    """
    return refresh.upsert_bill_master(_store(spark, landing, store_root), _land(spark, landing).bill_entries)


def bill_status_history(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Validity intervals of each bill's status."""
    history = bills.bill_status_history(_land(spark, landing).bill_entries)
    return _store(spark, landing, store_root).replace_and_read("bill_status_history", history)


def session_catalog(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed session with its latest metadata and download history."""
    return bills.session_catalog(_land(spark, landing).bill_entries)


def bill_entry_quality_report(spark: SparkSession, landing: str) -> DataFrame:
    """Data quality of landed bill entries per session."""
    return bills.bill_entry_quality_report(_land(spark, landing).bill_entries)


def monthly_passed_bills(spark: SparkSession, landing: str) -> DataFrame:
    """Passed bills per session and month of last action."""
    return bills.monthly_passed_bills(_land(spark, landing).bill_entries)


def session_pass_rates(spark: SparkSession, landing: str) -> DataFrame:
    """Share of passed bills per session."""
    return bills.session_pass_rates(_land(spark, landing).bill_entries)


def topic_bill_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Bills and passed bills per session and topic."""
    land = _land(spark, landing)
    return topics.topic_bill_counts(land.bill_entries, topics.keyword_lists(land.topic_keywords))


def keyword_hit_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Bills matched by each topic keyword."""
    land = _land(spark, landing)
    return topics.keyword_hit_counts(land.bill_entries, topics.keyword_pairs(land.topic_keywords))


def _all_sponsorships(spark: SparkSession, landing: str) -> DataFrame:
    return sponsors.flatten_all_sponsorships(_land(spark, landing).sponsor_responses)


def flatten_all_sponsorships(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Sponsorships of every jurisdiction and session from the latest response per bill."""
    store = _store(spark, landing, store_root)
    return store.replace_and_read("flatten_all_sponsorships", _all_sponsorships(spark, landing))


def sponsor_entry_rejects(spark: SparkSession, landing: str) -> DataFrame:
    """Sponsorship entries lacking a person or a current role."""
    return sponsors.sponsor_entry_rejects(_land(spark, landing).sponsor_responses)


def top_sponsors_per_session(spark: SparkSession, landing: str) -> DataFrame:
    """Top ten sponsor groups per jurisdiction and session."""
    return sponsors.top_sponsors_per_session(_all_sponsorships(spark, landing))


def sponsor_activity_by_person(spark: SparkSession, landing: str) -> DataFrame:
    """Activity of each sponsoring person by person id."""
    return sponsors.sponsor_activity_by_person(_all_sponsorships(spark, landing))


def party_share_of_sponsorships(spark: SparkSession, landing: str) -> DataFrame:
    """Share of sponsorships per party within each jurisdiction and session."""
    return sponsors.party_share_of_sponsorships(_all_sponsorships(spark, landing))


def sponsors_missing_from_roster(spark: SparkSession, landing: str) -> DataFrame:
    """Sponsoring people without a roster row."""
    land = _land(spark, landing)
    return sponsors.sponsors_missing_from_roster(sponsors.flatten_all_sponsorships(land.sponsor_responses), land.roster)


def introduced_topic_champions(spark: SparkSession, landing: str) -> DataFrame:
    """Top sponsors of the default session's topic bills, any status."""
    land = _land(spark, landing)
    return sponsors.introduced_topic_champions(land.bill_entries, land.sponsor_responses)


def bipartisan_topic_bills(spark: SparkSession, landing: str) -> DataFrame:
    """Staged passed topic bills with sponsors from at least two parties."""
    land = _land(spark, landing)
    staged = bills.stage_passed_topic_bills(land.bill_entries)
    return sponsors.bipartisan_topic_bills(sponsors.ordered_staged_sponsors(staged, land.sponsor_responses))


def pending_sponsor_lookups(spark: SparkSession, landing: str) -> DataFrame:
    """Staged bill keys still lacking a successful sponsor response."""
    land = _land(spark, landing)
    staged = bills.stage_passed_topic_bills(land.bill_entries)
    return sponsors.pending_sponsor_lookups(staged, land.sponsor_responses)


def plan_sponsor_batches(spark: SparkSession, landing: str) -> DataFrame:
    """Staged bill keys split into sponsor-service request batches."""
    staged = bills.stage_passed_topic_bills(_land(spark, landing).bill_entries)
    return sponsors.plan_sponsor_batches(staged)


def flatten_all_committee_memberships(spark: SparkSession, landing: str) -> DataFrame:
    """Memberships of every committee on the walked pages of every scope."""
    return committees.flatten_all_committee_memberships(_land(spark, landing).committee_pages)


def committee_sizes(spark: SparkSession, landing: str) -> DataFrame:
    """Membership counts of every committee."""
    return committees.committee_sizes(flatten_all_committee_memberships(spark, landing))


def influence_scores_all_jurisdictions(spark: SparkSession, landing: str) -> DataFrame:
    """Allow-listed committee scores for every jurisdiction."""
    land = _land(spark, landing)
    flat = committees.flatten_all_committee_memberships(land.committee_pages)
    return committees.influence_scores_all_jurisdictions(flat, land.committee_allowlist)


def members_missing_from_roster(spark: SparkSession, landing: str) -> DataFrame:
    """Committee members without a roster row."""
    land = _land(spark, landing)
    flat = committees.flatten_all_committee_memberships(land.committee_pages)
    return committees.members_missing_from_roster(flat, land.roster)


def champion_committee_overlap(spark: SparkSession, landing: str) -> DataFrame:
    """Topic sponsorships and allow-listed committee seats per person id, default jurisdiction."""
    land = _land(spark, landing)
    staged = sponsors.stage_bill_sponsors(land.bill_entries, land.sponsor_responses)
    flat = committees.flatten_all_committee_memberships(land.committee_pages)
    return committees.champion_committee_overlap(staged, flat, land.committee_allowlist)


def resume_committee_walk(spark: SparkSession, landing: str) -> DataFrame:
    """Where each committee page walk stands and which page comes next."""
    return committees.resume_committee_walk(_land(spark, landing).committee_pages)


def first_summary_hits_all(spark: SparkSession, landing: str) -> DataFrame:
    """First hit of the latest answered search of every state and search text."""
    return summaries.first_summary_hits_all(_land(spark, landing).summary_searches)


def summary_coverage_by_state(spark: SparkSession, landing: str) -> DataFrame:
    """Per state: searched, answered, with hits and with a summary."""
    return summaries.summary_coverage_by_state(_land(spark, landing).summary_searches)


def summary_hit_mismatches(spark: SparkSession, landing: str) -> DataFrame:
    """Searches whose trusted first hit is another bill."""
    return summaries.summary_hit_mismatches(first_summary_hits_all(spark, landing))


def pending_summary_searches(spark: SparkSession, landing: str) -> DataFrame:
    """Staged bill numbers without a successful summary search."""
    land = _land(spark, landing)
    staged = bills.stage_passed_topic_bills(land.bill_entries)
    return summaries.pending_summary_searches(staged, land.summary_searches)


def topic_tags_from_summaries(spark: SparkSession, landing: str) -> DataFrame:
    """Topics whose keywords occur in each search's first-hit summary."""
    land = _land(spark, landing)
    hits = summaries.first_summary_hits_all(land.summary_searches).where("ai_summary IS NOT NULL")
    tagged = topics.topic_tags(hits, "ai_summary", topics.keyword_lists(land.topic_keywords))
    return tagged.select("state_code", "search_text", "topic", "keywords")


def roster_profile_completeness(spark: SparkSession, landing: str) -> DataFrame:
    """Profile field coverage of the roster per jurisdiction."""
    return roster.roster_profile_completeness(roster.build_src_legislators(_land(spark, landing).roster))


def roster_namesakes(spark: SparkSession, landing: str) -> DataFrame:
    """Full names shared by several roster rows of a jurisdiction."""
    return roster.roster_namesakes(_land(spark, landing).roster)


# Changes over time and topics across sessions


def sponsor_list_history(spark: SparkSession, landing: str) -> DataFrame:
    """Validity intervals of each bill's sponsor list, with who joined and left."""
    land = _land(spark, landing)
    return changes.sponsor_list_history(land.sponsor_responses, land.table(SPONSOR_RECHECKS))


def committee_membership_changes(spark: SparkSession, landing: str) -> DataFrame:
    """Members who joined or left each committee between two complete page walks."""
    return changes.committee_membership_changes(_land(spark, landing).table(COMMITTEE_WALKS))


def suggest_topic_keywords(spark: SparkSession, landing: str) -> DataFrame:
    """Words that would extend each topic's keywords at little cost in precision."""
    land = _land(spark, landing)
    return scorecards.suggest_topic_keywords(land.bill_entries, land.topic_keywords)


def bill_action_latency(spark: SparkSession, landing: str) -> DataFrame:
    """Days from first sighting to passage, per session and topic."""
    land = _land(spark, landing)
    return scorecards.bill_action_latency(land.bill_entries, land.topic_keywords)


def legislator_scorecards(spark: SparkSession, landing: str) -> DataFrame:
    """Topic bills sponsored and passed by every legislator of every session."""
    land = _land(spark, landing)
    return scorecards.legislator_scorecards(land.bill_entries, _all_sponsorships(spark, landing), land.topic_keywords)


def monthly_scorecard_history(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Scorecards at the first day of every month; months already stored stay as they are."""
    land, store = _land(spark, landing), _store(spark, landing, store_root)
    return scorecard_history.extend_history(store, land.bill_entries, land.sponsor_responses, land.topic_keywords)


def build_bill_profiles(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Profile table: topics, sponsors, parties and own summary of every bill of every session."""
    land = _land(spark, landing)
    table = profiles.bill_profiles(land.bill_entries, _all_sponsorships(spark, landing), land.summary_searches, land.topic_keywords)
    return _store(spark, landing, store_root).replace_and_read("bill_profiles", table)


def stale_sponsor_lookups(spark: SparkSession, landing: str) -> DataFrame:
    """Passed topic bills of all states that changed since their last successful sponsor lookup, or never had one."""
    land = _land(spark, landing)
    return lookups.stale_sponsor_lookups(land.bill_entries, land.sponsor_responses, land.table(SPONSOR_RECHECKS))


# Landing audits


def quarantine_bad_responses(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Every unusable landed response with a reason."""
    rejects = audit.quarantine_bad_responses(_land(spark, landing))
    return _store(spark, landing, store_root).replace_and_read("quarantine_responses", rejects)


def lookup_failure_rates_daily(spark: SparkSession, landing: str) -> DataFrame:
    """Daily request and failure counts per service."""
    return audit.lookup_failure_rates_daily(_land(spark, landing))


def duplicate_landing_report(spark: SparkSession, landing: str) -> DataFrame:
    """Rows landed more than once, per landing table."""
    return audit.duplicate_landing_report(_land(spark, landing))


def export_request_log(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed service request with ISO 8601 fetch time."""
    return audit.export_request_log(_land(spark, landing))


# Refresh jobs that write several stored tables


def full_refresh(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the nine pipeline tables in order; rows written per table."""
    return refresh.full_refresh(_land(spark, landing), _store(spark, landing, store_root))


def check_refreshed_tables(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Gaps, repeats and broken links in the refreshed tables, which are built first where one is missing."""
    store = _store(spark, landing, store_root)
    if not all(map(store.exists, refresh.PIPELINE_TABLES)):
        refresh.full_refresh(_land(spark, landing), store)
    return checks.check_refreshed_tables(store)


def refresh_all_sessions(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the seven all-session tables in order; rows written per table."""
    return refresh.refresh_all_sessions(_land(spark, landing), _store(spark, landing, store_root))


def replace_table_atomically(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Atomically replace the stored source bill table and read it back."""
    return refresh.replace_source_bills(_land(spark, landing), _store(spark, landing, store_root))


# Streaming jobs: each call takes in everything landed so far. With ``folder``, where a stream keeps its
# tables and checkpoint, it goes on where the last call with that folder ended; without, it begins anew.


def _stream_store(spark: SparkSession, name: str, folder: str | None) -> tuple[TableStore, str]:
    folder = folder or fresh_run_folder(spark, "streams", name)
    return TableStore(spark, f"{folder}/tables"), f"{folder}/checkpoint"


def stream_latest_bill_status(spark: SparkSession, landing: str, folder: str | None = None) -> DataFrame:
    """Each bill's latest landed status, kept current as entries stream in."""
    store, checkpoint = _stream_store(spark, "latest_bill_status", folder)
    return landings.latest_bill_status(spark, landing, store, checkpoint)


def stream_newly_passed_bills(spark: SparkSession, landing: str, folder: str | None = None) -> DataFrame:
    """Each bill once, from its earliest passed entry in the stream."""
    store, checkpoint = _stream_store(spark, "newly_passed_bills", folder)
    return landings.newly_passed_bills(spark, landing, store, checkpoint)


def stream_request_outcomes_hourly(spark: SparkSession, landing: str, folder: str | None = None) -> DataFrame:
    """Requests and failures per service and UTC hour from the response streams."""
    store, checkpoint = _stream_store(spark, "request_outcomes_hourly", folder)
    return landings.request_outcomes_hourly(spark, landing, store, checkpoint)


def stream_dedupe_responses(spark: SparkSession, landing: str, folder: str | None = None) -> DataFrame:
    """Sponsor responses landed from a stream with each request exactly once."""
    store, checkpoint = _stream_store(spark, "dedupe_responses", folder)
    return landings.dedupe_responses(spark, landing, store.table_dir("responses"), checkpoint)


# Networks, sketches and similarity


def cosponsor_components(spark: SparkSession, landing: str) -> DataFrame:
    """Connected components of the co-sponsorship graph per jurisdiction and session."""
    return network.cosponsor_components(_all_sponsorships(spark, landing))


def sponsor_network_rank(spark: SparkSession, landing: str) -> DataFrame:
    """PageRank of co-sponsor endorsements directed at primary sponsors."""
    return network.sponsor_network_rank(_all_sponsorships(spark, landing))


def approx_distinct_sponsors_per_session(spark: SparkSession, landing: str) -> DataFrame:
    """Estimated distinct sponsoring people per jurisdiction and session."""
    return sketches.approx_distinct_sponsors(_all_sponsorships(spark, landing))


def approx_sponsors_per_bill_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Median, 90th and 99th percentile of sponsors per bill."""
    return sketches.sponsors_per_bill_quantiles(_all_sponsorships(spark, landing))


def approx_heavy_sponsors(spark: SparkSession, landing: str) -> DataFrame:
    """People holding at least one percent of all sponsorships."""
    return sketches.heavy_sponsors(_all_sponsorships(spark, landing))


def similar_bill_descriptions(spark: SparkSession, landing: str) -> DataFrame:
    """Pairs of bills in one session with near-identical descriptions."""
    src = bills.src_bills(_land(spark, landing).bill_entries, columns=["requested_session", "bill_id", "description"])
    return similarity.similar_descriptions(src)


def copied_bill_groups(spark: SparkSession, landing: str) -> DataFrame:
    """Bills with largely the same description as others of any state and session, by group."""
    src = bills.src_bills(_land(spark, landing).bill_entries, columns=["requested_session", "bill_id", "description"])
    return copies.copied_bill_groups(src)


# Learning and identity resolution


def learn_topic_classifier(spark: SparkSession, landing: str, topic: str = config.DEFAULT_TOPIC) -> DataFrame:
    """Train a text classifier for a topic on the keyword labels and score every source bill."""
    land = _land(spark, landing)
    keywords = topics.keyword_lists(land.topic_keywords)[topic]
    labelled = classifier.labelled_bills(bills.src_bills(land.bill_entries), keywords)
    model = classifier.train_topic_model(labelled)
    return classifier.score_bills(model, labelled)


def resolve_sponsor_identities(spark: SparkSession, landing: str) -> DataFrame:
    """Link sponsor and committee-member names to roster people."""
    land = _land(spark, landing)
    names = identity.response_names(
        sponsors.flatten_all_sponsorships(land.sponsor_responses),
        committees.flatten_all_committee_memberships(land.committee_pages),
    )
    return identity.resolve_identities(names, land.roster)
