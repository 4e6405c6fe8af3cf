"""Stored tables that are stated in SQL and rebuilt in the order of their dependencies.

A model is one SQL query that names the stored tables it reads; its result replaces
the table of the model's name. ``REFRESH_MODELS`` states a staging table and the three
reports this way, for those who maintain them in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from billwise import config
from billwise.functions.text import sql_string
from billwise.sinks.catalog import publish, session_in
from billwise.sinks.tables import TableStore

PROFILE = ", ".join(config.PROFILE_COLUMNS)
KEYWORDS = ", ".join(map(sql_string, config.CLIMATE_KEYWORDS))

REFRESH_MODELS = {
    "report_top_sponsors": f"""
        with top as (
            select sponsor_name, party, count(*) as climate_bills_passed
            from stg_sponsors
            group by sponsor_name, party
            order by climate_bills_passed desc, sponsor_name nulls last, party nulls last
            limit {config.TOP_K}
        )
        select sponsor_name, party, climate_bills_passed, current_district as district, current_chamber as chamber, {PROFILE}
        from top left join src_legislators on name = sponsor_name and jurisdiction = '{config.DEFAULT_STATE}'""",
    "report_passed_bills": """
        select b.bill_number, b.title, b.last_action_date, s.ai_summary
        from stg_passed_bills b left join stg_summaries s on s.bill_number = b.bill_number""",
    "report_influence_scores": f"""
        with scores as (
            select member_name, count(*) as climate_influence_score,
                   if(member_name is null, null, sort_array(collect_list(committee_name))) as climate_committees
            from stg_committee_members
            group by member_name
        )
        select member_name, climate_influence_score, climate_committees, current_party as party,
               current_district as district, current_chamber as chamber, {PROFILE}
        from scores left join src_legislators on name = member_name and jurisdiction = '{config.DEFAULT_STATE}'""",
    "stg_passed_bills": f"""
        select '{config.DEFAULT_STATE}' as state, number as bill_number, title, status, last_action, last_action_date
        from src_bills
        where requested_session = {config.DEFAULT_SESSION} and status = {config.PASSED_STATUS}
          and exists(array({KEYWORDS}), k -> coalesce(contains(title, k), false) or coalesce(contains(description, k), false))""",
}


def tables_named(spark: SparkSession, query: str) -> set[str]:
    """The tables that a SQL query names, as Spark's own parser finds them; names defined by ``with`` are none."""

    def items(seq) -> list:
        return [seq.apply(i) for i in range(seq.size())]

    def named(plan, defined: frozenset[str]) -> set[str]:
        kind, found = plan.getClass().getSimpleName(), set()
        if kind == "UnresolvedRelation":
            name = plan.tableName().replace("`", "").lower()
            return set() if name in defined else {name}
        if kind == "UnresolvedWith":
            for relation in items(plan.cteRelations()):
                found |= named(relation._2(), defined)
                defined |= {relation._1().lower()}
        for part in [*items(plan.children()), *items(plan.subqueries())]:
            found |= named(part, defined)
        return found

    return named(spark._jsparkSession.sessionState().sqlParser().parsePlan(query), frozenset())


def run_sql_models(store: TableStore, models: Mapping[str, str] = REFRESH_MODELS) -> DataFrame:
    """Rebuild the table of every model after those it reads; return (table_name, reads, row_count) per model.

    ``models`` maps table names to queries, in any order. Models that need each
    other in a circle, or one that names a table which is neither stored nor a model,
    raise before anything is replaced. A table changes only once its new version is
    complete, so a model that fails leaves its own and all later tables as they were.
    """
    spark = store.spark
    reads = {name: tables_named(spark, query) for name, query in models.items()}
    stored = set(store.names())
    unknown = sorted(set().union(*reads.values()) - stored - models.keys())
    if unknown:
        raise ValueError(f"models name unknown tables: {', '.join(unknown)}")
    order = [name for name in TopologicalSorter(reads).static_order() if name in models]
    session = session_in(spark, publish(store, sorted(stored)))
    for name in order:
        store.write(name, session.sql(models[name]))
        publish(store, [name])
    counts = [(name, sorted(reads[name]), session.table(name).count()) for name in order]
    return spark.createDataFrame(counts, "table_name string, reads array<string>, row_count bigint")
