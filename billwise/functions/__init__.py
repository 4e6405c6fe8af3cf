"""Column expressions shared by the pipeline.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from built-in Spark SQL functions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from billwise.functions.text import (
    bill_label,
    canonical_url,
    contains_any,
    display_default,
    is_calendar_date,
    list_or_default,
    mail_link,
    map_search_link,
    null_placeholders,
    percent_encode_uri,
    status_as_int,
    strip_spaces,
    trim_white_space,
)

__all__ = [
    "bill_label",
    "canonical_url",
    "contains_any",
    "display_default",
    "is_calendar_date",
    "list_or_default",
    "mail_link",
    "map_search_link",
    "null_placeholders",
    "percent_encode_uri",
    "status_as_int",
    "strip_spaces",
    "trim_white_space",
]
