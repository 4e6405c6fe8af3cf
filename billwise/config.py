"""Default parameters of the legislative pipeline.

Every operator takes these as arguments; the values below are only the
defaults used when a caller does not override them.
"""

from __future__ import annotations

# Session, state and status defaults of the default pipeline run.
DEFAULT_SESSION = 2172
DEFAULT_STATE = "CA"
DEFAULT_SPONSOR_SESSION = "20252026"
PASSED_STATUS = 4
DEFAULT_TOPIC = "climate"

# The nine default topic keywords, matched case-sensitively as substrings.
CLIMATE_KEYWORDS = (
    "climate",
    "environment",
    "emission",
    "energy",
    "pollution",
    "greenhouse",
    "decarbonization",
    "zero-emission",
    "sustainability",
)

# Roster values that stand for a missing value.
PLACEHOLDER_TOKENS = ("N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None")

# Host marker of assembly member photos, and the canonical prefix put before it.
IMAGE_HOST_MARKER = "assembly.example.org"
IMAGE_CANONICAL_PREFIX = "https://www."

# Session metadata columns that only the session entry of a bill list fills.
SESSION_METADATA_COLUMNS = (
    "session_id",
    "state_id",
    "year_start",
    "year_end",
    "prefile",
    "sine_die",
    "prior",
    "special",
    "session_tag",
    "session_title",
    "session_name",
)

# Profile columns of the roster that the reports show, in report order.
PROFILE_COLUMNS = (
    "gender",
    "email",
    "birth_date",
    "image",
    "district_address",
    "district_voice",
)

# Service request shapes: committee page size and sponsor lookup batch size.
COMMITTEE_PAGE_SIZE = 20
SPONSOR_BATCH_SIZE = 5

# Report sizes: the top-k cut and the row caps of the three report reads.
TOP_K = 10
TOP_SPONSORS_READ_CAP = 500
RECENT_BILLS_READ_CAP = 1000
TOP_INFLUENCERS_READ_CAP = 10

# Service quotas, in requests per second.
SUMMARY_REQUESTS_PER_SECOND = 5.0
SPONSOR_REQUESTS_PER_SECOND = 10.0
COMMITTEE_PAGE_PAUSE_SECONDS = 0.5

# Names of the three landed service response tables, keyed by service label.
RESPONSE_TABLES = {
    "sponsors": "sponsor_responses",
    "committees": "committee_pages",
    "summaries": "summary_searches",
}

# Display defaults of the dashboard cards.
MISSING_TEXT = "N/A"
NO_SUMMARY_TEXT = "No summary available"
NO_COMMITTEES_TEXT = "No committees listed"
MAP_SEARCH_PREFIX = "https://www.google.com/maps?q="
