"""Checks of the refreshed tables, to run before the reports are shown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise import config
from billwise.functions import strip_spaces
from billwise.plans.roster import roster_for
from billwise.sinks.tables import TableStore


def _failures(table: str, rows: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """(table_name, check_name, failures) of all ``checks`` of one table, from one pass over ``rows``.

    Each check is an aggregate that counts the rows which fail it.
    """
    counts = rows.agg(*[F.coalesce(count, F.lit(0)).cast("bigint").alias(name) for name, count in checks.items()])
    each = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failures")) for name in checks])
    return counts.select(F.lit(table).alias("table_name"), F.explode(each).alias("c")).select("table_name", "c.*")


def _repeated(*columns: str) -> Column:
    """Rows beyond the first of each combination of ``columns``, null being equal to null."""
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*columns))


def _marked(rows: DataFrame, known: DataFrame, key: Column, mark: str) -> DataFrame:
    """``rows`` with ``mark``: true where ``known`` (one column) holds ``key``, else null."""
    known = known.toDF(f"_{mark}").where(F.col(f"_{mark}").isNotNull()).distinct().withColumn(mark, F.lit(True))
    return rows.join(known, key == known[f"_{mark}"], "left")


def check_refreshed_tables(store: TableStore, jurisdiction: str = config.DEFAULT_STATE) -> DataFrame:
    """(table_name, check_name, failures) for gaps, repeats and broken links in the stored pipeline tables.

    Every check has a row, also without failures.
    """
    bills = store.read("stg_passed_bills").select("bill_number")
    sponsors = store.read("stg_sponsors")
    summaries = store.read("stg_summaries").where("ai_summary is not null")
    names = roster_for(store.read("src_legislators"), jurisdiction).select("name")

    bills = _marked(bills, sponsors.select(strip_spaces("bill_number")), strip_spaces("bill_number"), "sponsored")
    bills = _marked(bills, summaries.select("bill_number"), F.col("bill_number"), "summarised")
    number = F.col("bill_number")
    found = _failures(
        "stg_passed_bills",
        bills,
        {
            "null_number": F.count_if(number.isNull()),
            "repeated_number": F.count(number) - F.count_distinct(number),
            "no_sponsor": F.count_if(F.col("sponsored").isNull()),
            "no_summary": F.count_if(F.col("summarised").isNull()),
        },
    )
    people = {"stg_sponsors": (sponsors, "sponsor_name"), "stg_committee_members": (store.read("stg_committee_members"), "member_name")}
    for table, (rows, name) in people.items():
        listed = _marked(rows.select(name), names, F.col(name), "listed")
        found = found.unionByName(_failures(table, listed, {"not_in_roster": F.count_if(F.col("listed").isNull())}))
    reports = {
        "report_top_sponsors": {"repeated_sponsor": _repeated("sponsor_name", "party")},
        "report_influence_scores": {"repeated_member": _repeated("member_name")},
    }
    for table, checks in reports.items():
        found = found.unionByName(_failures(table, store.read(table), checks))
    return found
