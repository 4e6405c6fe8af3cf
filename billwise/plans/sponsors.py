"""Sponsorship tables built from landed sponsor-service responses.

A sponsor response answers a request for up to five bill numbers. Requests
fail and are retried, so a bill can be answered by several responses; the
latest usable one wins. Bodies are parsed once per response; the choice of
the latest response is a grouped ``max_by`` whose payload is only the part
of the body that a key needs, so the shuffle carries a fraction of the
response text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise import config
from billwise.functions import strip_spaces
from billwise.operators import latest_per_key, sort_columns, top_k, top_k_per_group
from billwise.plans.bills import stage_passed_topic_bills, topic_bills
from billwise.sources.responses import parse_sponsor_responses, request_ok

STAGED_SPONSOR_COLUMNS = (
    "bill_number",
    "ocd_bill_id",
    "ocd_person_id",
    "sponsor_name",
    "party",
    "role",
    "district",
    "is_primary",
)


def _entry_columns(result: Column, entry: Column) -> list[Column]:
    person = entry["person"]
    return [
        result["identifier"].alias("bill_number"),
        result["id"].alias("ocd_bill_id"),
        person["id"].alias("ocd_person_id"),
        person["name"].alias("sponsor_name"),
        person["party"].alias("party"),
        person["current_role"]["title"].alias("role"),
        person["current_role"]["district"].alias("district"),
        F.coalesce(entry["primary"], F.lit(False)).alias("is_primary"),
    ]


def _complete(entry: Column) -> Column:
    return entry["person"].isNotNull() & entry["person"]["current_role"].isNotNull()


def staged_sponsor_keys(staged: DataFrame) -> DataFrame:
    """Distinct space-free bill numbers of the staged bills, as ``key`` (a null number stays null)."""
    return staged.select(strip_spaces("bill_number").alias("key")).distinct()


def sponsor_results_for_keys(
    responses: DataFrame,
    keys: DataFrame,
    jurisdiction: str = config.DEFAULT_STATE,
    session: str = config.DEFAULT_SPONSOR_SESSION,
) -> DataFrame:
    """Per key: the results of the latest usable response that requested it.

    A response requested a key when its ``identifiers`` contain it; from that
    response only the results whose identifier, spaces removed, equals the key
    are kept. Output: ``key``, ``request_id``, ``result`` (one row per result).
    """
    scoped = responses.where((F.col("jurisdiction") == F.lit(jurisdiction)) & (F.col("session") == F.lit(session)))
    parsed = parse_sponsor_responses(scoped.select("request_id", "fetched_at", "identifiers", "http_status", "body"))
    # Each key gets its own results before the join, which then moves no other key's. A key
    # without any stays: the latest response counts even if it found nothing.
    own_results = F.transform(
        F.array_distinct("identifiers"),
        lambda key: F.struct(
            key.alias("key"), F.filter("results", lambda r: strip_spaces(r["identifier"]) == key).alias("matches")
        ),
    )
    # Only usable responses request keys; exploding a null list yields no rows.
    requested = parsed.select("request_id", "fetched_at", F.explode(F.when(F.col("usable"), own_results)).alias("asked"))
    asked = requested.select("request_id", "fetched_at", "asked.*").join(keys, "key", "left_semi")
    latest = latest_per_key(asked, ["key"], ["fetched_at", "request_id"], ["request_id", "matches"])
    return latest.select("key", "request_id", F.explode("matches").alias("result"))


def stage_bill_sponsors_from(
    staged: DataFrame,
    responses: DataFrame,
    jurisdiction: str = config.DEFAULT_STATE,
    session: str = config.DEFAULT_SPONSOR_SESSION,
) -> DataFrame:
    """Every complete sponsorship entry of the staged bills, in the staged-sponsor layout."""
    results = sponsor_results_for_keys(responses, staged_sponsor_keys(staged), jurisdiction, session)
    entries = results.select("result", F.explode("result.sponsorships").alias("entry"))
    return entries.where(_complete(F.col("entry"))).select(*_entry_columns(F.col("result"), F.col("entry")))


def stage_bill_sponsors(
    entries: DataFrame,
    responses: DataFrame,
    session: int = config.DEFAULT_SESSION,
    state: str = config.DEFAULT_STATE,
    sponsor_session: str = config.DEFAULT_SPONSOR_SESSION,
    keywords: Sequence[str] = config.CLIMATE_KEYWORDS,
) -> DataFrame:
    """Sponsorships of the staged passed topic bills of one session."""
    staged = stage_passed_topic_bills(entries, session, state, keywords)
    return stage_bill_sponsors_from(staged, responses, state, sponsor_session)


def sponsor_entry_rejects_for_keys(
    staged: DataFrame,
    responses: DataFrame,
    jurisdiction: str = config.DEFAULT_STATE,
    session: str = config.DEFAULT_SPONSOR_SESSION,
) -> DataFrame:
    """Entries of the staged bills' chosen results that lack a person or a current role."""
    results = sponsor_results_for_keys(responses, staged_sponsor_keys(staged), jurisdiction, session)
    entries = results.select("request_id", "result", F.posexplode("result.sponsorships").alias("entry_index", "entry"))
    return entries.where(~_complete(F.col("entry"))).select(
        "request_id",
        F.col("result.identifier").alias("bill_number"),
        "entry_index",
        F.when(F.col("entry.person").isNull(), F.lit("no_person")).otherwise(F.lit("no_role")).alias("reason"),
    )


def every_sponsor_result(responses: DataFrame) -> DataFrame:
    """Each result of each usable response, with its bill (``bill_key``) and what orders it.

    Of a bill's results, the one with the greatest (fetched_at, request_id, neg_index) is the latest.
    """
    return (
        parse_sponsor_responses(responses.select("jurisdiction", "session", "request_id", "fetched_at", "http_status", "body"))
        .select(
            "jurisdiction",
            "session",
            "request_id",
            "fetched_at",
            F.posexplode(F.when(F.col("usable"), F.col("results"))).alias("result_index", "result"),
        )
        .withColumn("bill_key", strip_spaces("result.identifier"))
        .withColumn("neg_index", -F.col("result_index"))
    )


def people_of(result: str) -> Column:
    """The person ids of a result's complete sponsorship entries, each once."""
    people = F.transform(F.filter(f"{result}.sponsorships", _complete), lambda entry: entry["person"]["id"])
    return F.array_distinct(F.array_compact(people))


def flatten_all_sponsorships(responses: DataFrame) -> DataFrame:
    """Complete sponsorship entries of every jurisdiction and session.

    The bill is (jurisdiction, session, identifier without spaces); its result
    comes from the latest usable response holding such a result (ties to the
    greater request id, then the earlier position in that response).
    """
    latest = latest_per_key(
        every_sponsor_result(responses),
        ["jurisdiction", "session", "bill_key"],
        ["fetched_at", "request_id", "neg_index"],
        ["result"],
    )
    entries = latest.select(
        "jurisdiction",
        "session",
        "result",
        F.posexplode("result.sponsorships").alias("entry_index", "entry"),
    )
    cols = _entry_columns(F.col("result"), F.col("entry"))
    return entries.where(_complete(F.col("entry"))).select(
        "jurisdiction", "session", *cols[:2], F.col("entry_index").cast("int").alias("entry_index"), *cols[2:]
    )


def sponsor_entry_rejects(responses: DataFrame) -> DataFrame:
    """Entries of usable sponsor responses that lack a person or a current role.

    Rejects are found where each response is read; landed copies are removed
    afterwards on the small reject rows rather than on the response bodies.
    """
    parsed = parse_sponsor_responses(
        (responses.select("request_id", "http_status", "body"))
    )
    results = parsed.select(
        "request_id", F.posexplode(F.when(F.col("usable"), F.col("results"))).alias("result_index", "result")
    )
    entries = results.select(
        "request_id",
        "result_index",
        F.col("result.identifier").alias("identifier"),
        F.posexplode("result.sponsorships").alias("entry_index", "entry"),
    )
    reason = F.when(F.col("entry.person").isNull(), F.lit("no_person")).when(
        F.col("entry.person.current_role").isNull(), F.lit("no_role")
    )
    rejects = entries.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "request_id",
        F.col("result_index").cast("int").alias("result_index"),
        F.col("entry_index").cast("int").alias("entry_index"),
        "identifier",
        "reason",
    )
    # Landed copies of a response give identical rejects; only these small rows are shuffled.
    return rejects.distinct()


def sponsor_counts(sponsorships: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Rows per (``groups``, sponsor_name, party); null names and parties form groups."""
    return sponsorships.groupBy(*groups, "sponsor_name", "party").agg(F.count(F.lit(1)).alias("n"))


def top_sponsor_groups(sponsorships: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` (sponsor_name, party) groups with most rows; ties by name then party, nulls last."""
    counts = sponsor_counts(sponsorships)
    order = [F.col("n").desc(), *sort_columns(["sponsor_name", "party"])]
    return top_k(counts, order, k)


def top_sponsors_per_session(flat: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` most frequent sponsor groups in every jurisdiction and session."""
    counts = sponsor_counts(flat, ["jurisdiction", "session"])
    order = [F.col("n").desc(), *sort_columns(["sponsor_name", "party"])]
    ranked = top_k_per_group(counts, ["jurisdiction", "session"], order, k)
    return ranked.select(
        "jurisdiction",
        "session",
        F.col("rank").cast("int").alias("rank"),
        "sponsor_name",
        "party",
        F.col("n").alias("sponsorships"),
    )


def sponsor_activity_by_person(flat: DataFrame) -> DataFrame:
    """Per (jurisdiction, person id): rows, bills, primary rows, sessions and name variants."""
    bill = F.struct(F.col("session"), strip_spaces("bill_number"))
    return flat.groupBy("jurisdiction", "ocd_person_id").agg(
        F.count(F.lit(1)).alias("sponsorships"),
        F.count_distinct(bill).alias("distinct_bills"),
        F.count_if(F.col("is_primary")).alias("primary_count"),
        F.count_distinct("session").alias("sessions"),
        F.count_distinct("sponsor_name").alias("name_variants"),
    )


def party_share_of_sponsorships(flat: DataFrame) -> DataFrame:
    """Share of sponsorship rows per party within each jurisdiction and session."""
    per_party = flat.groupBy("jurisdiction", "session", "party").agg(F.count(F.lit(1)).alias("sponsorships"))
    totals = per_party.groupBy("jurisdiction", "session").agg(F.sum("sponsorships").alias("_total"))
    return per_party.join(totals, ["jurisdiction", "session"]).select(
        "jurisdiction",
        "session",
        "party",
        "sponsorships",
        (F.col("sponsorships") / F.col("_total")).alias("share"),
    )


def sponsors_missing_from_roster(flat: DataFrame, roster: DataFrame) -> DataFrame:
    """Sponsoring person ids with no roster row, with their sponsorship count."""
    ids = roster.select(F.col("id").alias("ocd_person_id")).where(F.col("ocd_person_id").isNotNull())
    people = flat.where(F.col("ocd_person_id").isNotNull()).join(ids, "ocd_person_id", "left_anti")
    return people.groupBy("jurisdiction", "ocd_person_id").agg(
        F.min("sponsor_name").alias("any_name"), F.count(F.lit(1)).alias("sponsorships")
    )


def bipartisan_topic_bills(sponsors: DataFrame) -> DataFrame:
    """Staged bills whose sponsors come from at least two parties.

    ``primary_party`` is the party of the first primary sponsor in response
    order, so the input must carry ``entry_order`` (see ``ordered_staged_sponsors``).
    """
    first_primary = F.min_by(
        F.col("party"), F.when(F.col("is_primary"), F.col("entry_order"))
    )
    out = sponsors.groupBy("bill_number").agg(
        F.sort_array(F.collect_set("party")).alias("parties"),
        F.count(F.lit(1)).alias("sponsors"),
        first_primary.alias("primary_party"),
    )
    return out.where(F.size("parties") >= 2)


def ordered_staged_sponsors(
    staged: DataFrame,
    responses: DataFrame,
    jurisdiction: str = config.DEFAULT_STATE,
    session: str = config.DEFAULT_SPONSOR_SESSION,
) -> DataFrame:
    """Staged sponsorship rows with their position in the response, as ``entry_order``."""
    results = sponsor_results_for_keys(responses, staged_sponsor_keys(staged), jurisdiction, session)
    entries = results.select(
        "result", F.posexplode("result.sponsorships").alias("entry_index", "entry")
    ).where(_complete(F.col("entry")))
    return entries.select(
        *_entry_columns(F.col("result"), F.col("entry")), F.col("entry_index").alias("entry_order")
    )


def introduced_topic_champions(
    entries: DataFrame,
    responses: DataFrame,
    session: int = config.DEFAULT_SESSION,
    state: str = config.DEFAULT_STATE,
    sponsor_session: str = config.DEFAULT_SPONSOR_SESSION,
    keywords: Sequence[str] = config.CLIMATE_KEYWORDS,
    k: int = config.TOP_K,
) -> DataFrame:
    """Top sponsors of the session's topic bills whatever their status."""
    bills = topic_bills(entries, keywords, session=session, passed_only=False, columns=["number"])
    staged = bills.select(F.col("number").alias("bill_number"))
    sponsors = stage_bill_sponsors_from(staged, responses, state, sponsor_session)
    return top_sponsor_groups(sponsors, k).select(
        "sponsor_name", "party", F.col("n").alias("topic_bills_sponsored")
    )


def pending_sponsor_lookups(
    staged: DataFrame,
    responses: DataFrame,
    jurisdiction: str = config.DEFAULT_STATE,
    session: str = config.DEFAULT_SPONSOR_SESSION,
) -> DataFrame:
    """Staged keys still lacking a successful sponsor response, with their attempts.

    A bill without a number cannot be requested and gives no key.
    """
    keys = staged_sponsor_keys(staged).where(F.col("key").isNotNull())
    asked = responses.where(
        (F.col("jurisdiction") == F.lit(jurisdiction)) & (F.col("session") == F.lit(session))
    ).select(
        "request_id",
        "fetched_at",
        "http_status",
        request_ok().alias("ok"),
        F.explode(F.array_distinct("identifiers")).alias("key"),
    )
    asked = asked.join(keys, "key", "left_semi")
    per_key = asked.groupBy("key").agg(
        F.count_distinct("request_id").alias("attempts"),
        F.max_by("http_status", F.struct("fetched_at", "request_id")).alias("last_status"),
        F.max(F.col("ok").cast("int")).alias("_done"),
    )
    return keys.join(per_key, "key", "left").where(F.coalesce(F.col("_done"), F.lit(0)) == 0).select(
        "key",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"),
    )


def plan_sponsor_batches(
    staged: DataFrame, batch_size: int = config.SPONSOR_BATCH_SIZE, buckets: int = 1024
) -> DataFrame:
    """Split the staged keys into batches of at most ``batch_size`` keys.

    Keys are numbered inside hash buckets, each bucket going on where the one
    before it ends, and the numbers are cut into runs of ``batch_size``. Only the
    last batch can be short, on any cluster, and only the bucket sizes, never the
    keys, meet in one task.
    """
    requestable = staged_sponsor_keys(staged).where(F.col("key").isNotNull())
    keys = requestable.withColumn("_bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    sizes = keys.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("key")) - 1
    numbered = keys.withColumn("_place", place).join(offsets, "_bucket")
    batch_id = F.floor((F.col("_place") + F.col("_offset")) / batch_size).cast("bigint")
    return numbered.groupBy(batch_id.alias("batch_id")).agg(F.sort_array(F.collect_list("key")).alias("keys"))
