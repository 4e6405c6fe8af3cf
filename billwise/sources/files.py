"""File sources: landed keyed bill-list JSON documents and roster CSV files.

Both scans declare their schema up front, so nothing is inferred from the
data: a keyed bill-list document is read as a map from entry key to entry
struct and exploded (discarding the keys), and roster CSV columns are all
read as text and selected by header name, so '07' stays '07' and column
order in the files does not matter.

Whole-document JSON and quoted multi-line CSV fields make a file
unsplittable; these scans parallelise across files, which is how landed
snapshots arrive (one document per download).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.plans.roster import ROSTER_COLUMNS

# Fields of one keyed bill-list entry: bill fields, then the session metadata
# that only the session entry fills.
BILL_LIST_ENTRY_TYPE = (
    "struct<bill_id:bigint, number:string, change_hash:string, url:string, status_date:string, "
    "status:string, last_action_date:string, last_action:string, title:string, description:string, "
    "session_id:bigint, state_id:bigint, year_start:int, year_end:int, prefile:int, sine_die:int, "
    "prior:int, special:int, session_tag:string, session_title:string, session_name:string>"
)

BILL_LIST_DOCUMENT_SCHEMA = (
    f"status string, snapshot_id bigint, masterlist map<string, {BILL_LIST_ENTRY_TYPE}>"
)


def scan_keyed_bill_lists(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """One row per entry of every keyed bill-list document under ``path``.

    The object keys are discarded; each row carries the document's
    ``snapshot_id`` and the entry's fields, absent fields as null.
    """
    docs = spark.read.schema(BILL_LIST_DOCUMENT_SCHEMA).option("multiLine", multi_line).json(path)
    entries = docs.select("snapshot_id", F.explode(F.map_values("masterlist")).alias("e"))
    return entries.select("snapshot_id", "e.*")


def scan_roster_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = ROSTER_COLUMNS
) -> DataFrame:
    """Roster rows from header CSV files, every column as text, selected by header name.

    Fields may be quoted, with doubled inner quotes and embedded newlines;
    an empty field reads as null and placeholder tokens stay as text.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"roster files lack columns {missing}")
    return raw.select(*[F.col(c).cast("string").alias(c) for c in columns])
