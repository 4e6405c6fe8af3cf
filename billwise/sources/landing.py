"""Read the landing tables.

Landing tables are Parquet, one table per name under a landing folder. Reads
are lazy: Catalyst prunes columns and pushes filters into the Parquet scan,
so a caller that selects two columns and filters a session reads only those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from billwise.sinks.tables import TableStore

BILL_ENTRIES = "bill_entries"
LEGISLATOR_ROSTER = "legislator_roster"
SPONSOR_RESPONSES = "sponsor_responses"
COMMITTEE_PAGES = "committee_pages"
SUMMARY_SEARCHES = "summary_searches"
COMMITTEE_ALLOWLIST = "committee_allowlist"
TOPIC_KEYWORDS = "topic_keywords"
SPONSOR_RECHECKS = "sponsor_rechecks"
COMMITTEE_WALKS = "committee_walks"


# Declared schemas of the landing tables. Reading with a declared schema
# skips footer inference (a job per read) and pins the types the plans
# rely on, whatever the writer of a landing file inferred.
LANDING_SCHEMAS = {
    BILL_ENTRIES: (
        "snapshot_id bigint, fetched_at timestamp, requested_session bigint, entry_key string, "
        "bill_id bigint, number string, change_hash string, url string, status_date string, "
        "status string, last_action_date string, last_action string, title string, description string, "
        "session_id bigint, state_id bigint, year_start int, year_end int, prefile int, sine_die int, "
        "prior int, special int, session_tag string, session_title string, session_name string"
    ),
    LEGISLATOR_ROSTER: (
        "id string, name string, current_party string, current_district string, current_chamber string, "
        "given_name string, family_name string, gender string, email string, birth_date string, "
        "image string, links string, capitol_address string, capitol_voice string, "
        "district_address string, district_voice string, jurisdiction string"
    ),
    SPONSOR_RESPONSES: (
        "request_id bigint, jurisdiction string, session string, identifiers array<string>, "
        "fetched_at timestamp, http_status int, body string, error string"
    ),
    COMMITTEE_PAGES: (
        "request_id bigint, jurisdiction string, chamber string, page int, per_page int, "
        "fetched_at timestamp, http_status int, body string, error string"
    ),
    SUMMARY_SEARCHES: (
        "request_id bigint, search_text string, state_code string, fetched_at timestamp, "
        "http_status int, body string, error string"
    ),
    SPONSOR_RECHECKS: (
        "request_id bigint, jurisdiction string, session string, identifiers array<string>, "
        "fetched_at timestamp, http_status int, body string, error string"
    ),
    COMMITTEE_WALKS: (
        "walk_id bigint, request_id bigint, jurisdiction string, chamber string, page int, per_page int, "
        "fetched_at timestamp, http_status int, body string, error string"
    ),
    COMMITTEE_ALLOWLIST: "topic string, chamber string, committee_name string",
    TOPIC_KEYWORDS: "topic string, keyword string",
}


def table_path(folder: str, name: str) -> str:
    """Location of landing table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table lazily, with its declared schema when it has one."""
    reader = spark.read
    if name in LANDING_SCHEMAS:
        reader = reader.schema(LANDING_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Landing:
    """The landing tables of one landing folder, read lazily on access."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.folder, name)

    @property
    def bill_entries(self) -> DataFrame:
        return self.table(BILL_ENTRIES)

    @property
    def roster(self) -> DataFrame:
        return self.table(LEGISLATOR_ROSTER)

    @property
    def sponsor_responses(self) -> DataFrame:
        return self.table(SPONSOR_RESPONSES)

    @property
    def committee_pages(self) -> DataFrame:
        return self.table(COMMITTEE_PAGES)

    @property
    def summary_searches(self) -> DataFrame:
        return self.table(SUMMARY_SEARCHES)

    @property
    def committee_allowlist(self) -> DataFrame:
        return self.table(COMMITTEE_ALLOWLIST)

    @property
    def topic_keywords(self) -> DataFrame:
        return self.table(TOPIC_KEYWORDS)


@dataclass(frozen=True)
class GrowingLanding(Landing):
    """A landing folder of which some tables grow in a store, a batch of rows at a time.

    A batch is complete or not there at all, so a run that stops while it lands
    leaves no half batch behind.
    """

    store: TableStore
    growing: tuple[str, ...] = (SPONSOR_RESPONSES, COMMITTEE_PAGES, SUMMARY_SEARCHES)

    def table(self, name: str) -> DataFrame:
        if name in self.growing:
            return self.store.read_all(name, LANDING_SCHEMAS[name])
        return super().table(name)

    def land(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to the growing table ``name``."""
        if name not in self.growing:
            raise ValueError(f"{name} does not grow in this landing")
        self.store.write(name, rows)
