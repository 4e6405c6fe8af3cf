"""Bill tables built from landed bill-list snapshots.

A bill-list snapshot is one download of a session's keyed bill list; each
entry is one landed row. Sessions are downloaded more than once, rows can be
landed twice (same snapshot and entry key) and arrive late. The builders here
turn those rows into the source bill table, the topic selections and the
bill-history tables.

Scale notes: ``bill_entries`` is the largest table. Every builder pushes its
session and row filters below the de-duplication, so the only full shuffle is
of the rows that survive them, and "latest snapshot" is a grouped maximum
over three columns (one row per session) that the planner broadcasts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise import config
from billwise.functions.text import is_whole_number
from billwise.functions import contains_any, is_calendar_date, status_as_int
from billwise.operators import greatest_of

# Columns of the source bill table, in order.
SRC_BILL_COLUMNS = (
    "requested_session",
    "bill_id",
    "number",
    "change_hash",
    "url",
    "status_date",
    "status",
    "last_action_date",
    "last_action",
    "title",
    "description",
)


def latest_snapshots(entries: DataFrame) -> DataFrame:
    """One row per requested session: the snapshot with the greatest (fetched_at, snapshot_id)."""
    return greatest_of(entries, ["requested_session"], ["fetched_at", "snapshot_id"]).select(
        "requested_session", "snapshot_id"
    )


def src_bills(
    entries: DataFrame,
    row_filter: Column | None = None,
    columns: Sequence[str] = SRC_BILL_COLUMNS,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The source bill table: the latest snapshot of each session, bill entries only.

    A row landed twice counts once; the session entry, the session metadata
    and the landing columns are dropped; ``status`` becomes an integer.
    ``row_filter`` (over the landed columns, status as text) is applied before
    de-duplication, which is exact because copies are identical and keeps the
    shuffle to the rows a caller wants. ``columns`` (in source-table order)
    limits the output, and with it the columns the de-duplication shuffles,
    to what a caller needs. ``derived`` adds named per-row expressions over
    the landed columns, computed before de-duplication (exact, as copies are
    identical), so a caller can shuffle a flag instead of a long text.
    """
    columns = [c for c in SRC_BILL_COLUMNS if c in set(columns)]
    rows = entries.where(F.col("bill_id").isNotNull())
    if row_filter is not None:
        rows = rows.where(row_filter)
    # One row per session, so a small table at any number of bills; sent to the bills, it spares their texts a shuffle.
    rows = rows.join(F.broadcast(latest_snapshots(entries)), ["requested_session", "snapshot_id"], "left_semi")
    # Landed copies share (snapshot_id, entry_key) and are identical in every column, so a
    # distinct over the kept columns removes them; it plans as a hash aggregate with
    # map-side de-duplication.
    derived = dict(derived or {})
    rows = rows.select("snapshot_id", "entry_key", *columns, *[e.alias(n) for n, e in derived.items()]).distinct()
    return rows.select(
        *[status_as_int("status").alias("status") if c == "status" else F.col(c) for c in columns], *derived
    )


def _passed_text() -> Column:
    """Landed status text that reads as the passed status."""
    return status_as_int("status") == config.PASSED_STATUS


def topic_bills(
    entries: DataFrame,
    keywords: Sequence[str] = config.CLIMATE_KEYWORDS,
    session: int | None = None,
    passed_only: bool = True,
    columns: Sequence[str] = SRC_BILL_COLUMNS,
) -> DataFrame:
    """Source bills whose title or description contains a keyword, case-sensitively.

    ``session`` restricts to one requested session (pushed into the scan);
    ``passed_only`` keeps status 4 only.
    """
    cond = contains_any(["title", "description"], keywords)
    if passed_only:
        cond = cond & _passed_text()
    if session is not None:
        entries = entries.where(F.col("requested_session") == F.lit(session))
    return src_bills(entries, row_filter=cond, columns=columns)


def stage_passed_topic_bills(
    entries: DataFrame,
    session: int = config.DEFAULT_SESSION,
    state: str = config.DEFAULT_STATE,
    keywords: Sequence[str] = config.CLIMATE_KEYWORDS,
) -> DataFrame:
    """Passed bills of one session that mention a topic keyword, as the staging table."""
    needed = ["requested_session", "number", "title", "status", "last_action", "last_action_date"]
    bills = topic_bills(entries, keywords, session=session, passed_only=True, columns=needed)
    return bills.select(
        F.lit(state).alias("state"),
        F.col("number").alias("bill_number"),
        "title",
        "status",
        "last_action",
        "last_action_date",
    )


def passed_topic_bills_all_sessions(
    entries: DataFrame, keywords: Sequence[str] = config.CLIMATE_KEYWORDS
) -> DataFrame:
    """Passed topic bills of every landed session."""
    needed = ["requested_session", "bill_id", "number", "title", "last_action_date"]
    return topic_bills(entries, keywords, passed_only=True, columns=needed).select(*needed)


def _bill_entry_rows(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bill entries of every snapshot, a row landed twice counted once (copies are identical)."""
    keep = ["snapshot_id", "entry_key", *[c for c in columns if c not in ("snapshot_id", "entry_key")]]
    return entries.where(F.col("bill_id").isNotNull()).select(*keep).distinct()


def bill_status_history(entries: DataFrame) -> DataFrame:
    """Validity intervals of each bill's status across snapshots.

    Snapshots holding a bill are ordered by (fetched_at, snapshot_id);
    consecutive equal statuses (null equal to null) form one run, valid from
    its first snapshot to the next run's first snapshot. The window is
    partitioned by bill, whose rows are one per snapshot.
    """
    per_snapshot = (
        entries.where(F.col("bill_id").isNotNull())
        .select(
            "requested_session",
            "bill_id",
            "snapshot_id",
            "fetched_at",
            status_as_int("status").alias("status"),
        )
        .dropDuplicates(["requested_session", "bill_id", "snapshot_id"])
    )
    w = Window.partitionBy("requested_session", "bill_id").orderBy("fetched_at", "snapshot_id")
    prev = F.lag("status").over(w)
    is_first = F.row_number().over(w) == 1
    starts = per_snapshot.withColumn(
        "_start", is_first | ~prev.eqNullSafe(F.col("status"))
    ).where("_start")
    return starts.select(
        "requested_session",
        "bill_id",
        "status",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
    )


def session_catalog(entries: DataFrame) -> DataFrame:
    """Every landed session with its latest snapshot's session metadata and download history."""
    history = entries.groupBy("requested_session").agg(
        F.max(F.struct("fetched_at", "snapshot_id")).alias("_latest"),
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.max("fetched_at").alias("last_fetched"),
    )
    meta_cols = ["session_id", "state_id", "year_start", "year_end", "sine_die", "session_name"]
    session_rows = (
        entries.where(F.col("entry_key") == F.lit("session"))
        .select(
            F.col("requested_session").alias("_rs"),
            F.col("snapshot_id").alias("_sid"),
            *meta_cols,
        )
        .dropDuplicates(["_rs", "_sid"])
    )
    joined = history.join(
        session_rows,
        (F.col("requested_session") == F.col("_rs")) & (F.col("_latest.snapshot_id") == F.col("_sid")),
        "left",
    )
    return joined.select("requested_session", *meta_cols, "snapshots", "last_fetched")


def service_sessions(entries: DataFrame) -> DataFrame:
    """(requested_session, jurisdiction, session): how the sponsor and summary services name each landed session.

    The jurisdiction is the first word of the session's name and the session its years
    written together; either is null where the metadata lacks a part.
    """
    state, years = F.substring_index("session_name", " ", 1), F.concat("year_start", "year_end")
    return session_catalog(entries).select("requested_session", state.alias("jurisdiction"), years.alias("session"))


def bill_entry_quality_report(entries: DataFrame) -> DataFrame:
    """Per session: entry counts with nulls, unreadable statuses, bad dates and padded titles."""
    rows = _bill_entry_rows(
        entries, ["requested_session", "bill_id", "title", "description", "status", "last_action_date"]
    )
    title = F.col("title")
    padded = title.isNotNull() & (title.startswith(" ") | title.endswith(" "))
    return rows.groupBy("requested_session").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("bill_id").alias("distinct_bills"),
        F.count_if(title.isNull()).alias("null_title"),
        F.count_if(F.col("description").isNull()).alias("null_description"),
        F.count_if(~is_whole_number("status")).alias("bad_status"),
        F.count_if(~is_calendar_date("last_action_date")).alias("bad_date"),
        F.count_if(padded).alias("padded_title"),
    )


def monthly_passed_bills(entries: DataFrame) -> DataFrame:
    """Passed bills per session by month of their last action (null month for bad dates)."""
    passed = src_bills(
        entries, row_filter=_passed_text(), columns=["requested_session", "bill_id", "last_action_date"]
    )
    month = F.when(is_calendar_date("last_action_date"), F.substring("last_action_date", 1, 7))
    return (
        passed.withColumn("month", month)
        .groupBy("requested_session", "month")
        .agg(F.count(F.lit(1)).alias("passed"))
    )


def session_pass_rates(entries: DataFrame) -> DataFrame:
    """Share of bills that passed in each session's latest bill list."""
    bills = src_bills(entries, columns=["requested_session", "bill_id", "status"])
    return (
        bills.groupBy("requested_session")
        .agg(
            F.count(F.lit(1)).alias("bills"),
            F.count_if(F.col("status") == config.PASSED_STATUS).alias("passed"),
            F.count_if(F.col("status").isNull()).alias("unknown_status"),
        )
        .withColumn("pass_rate", F.col("passed") / F.col("bills"))
    )


def passed_topic_from_source(
    src: DataFrame,
    session: int = config.DEFAULT_SESSION,
    state: str = config.DEFAULT_STATE,
    keywords: Sequence[str] = config.CLIMATE_KEYWORDS,
) -> DataFrame:
    """The staging selection applied to an already built source bill table."""
    cond = (
        (F.col("requested_session") == F.lit(session))
        & (F.col("status") == config.PASSED_STATUS)
        & contains_any(["title", "description"], keywords)
    )
    return src.where(cond).select(
        F.lit(state).alias("state"),
        F.col("number").alias("bill_number"),
        "title",
        "status",
        "last_action",
        "last_action_date",
    )
