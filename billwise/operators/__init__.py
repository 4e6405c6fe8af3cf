"""Generic DataFrame operators: latest version per key, paged walks, ranking."""

from billwise.operators.latest import greatest_of, latest_per_key, ordering_key
from billwise.operators.pages import mark_walked_pages, walk_summary
from billwise.operators.ranking import read_ordered, sort_columns, top_k, top_k_per_group

__all__ = [
    "greatest_of",
    "latest_per_key",
    "mark_walked_pages",
    "ordering_key",
    "read_ordered",
    "sort_columns",
    "top_k",
    "top_k_per_group",
    "walk_summary",
]
