"""Stored tables read by name, and tables rebuilt from SQL."""

from __future__ import annotations

from graphlib import CycleError

import pytest

from billwise.plans.refresh import full_refresh
from billwise.plans.sql_models import REFRESH_MODELS, run_sql_models, tables_named
from billwise.sinks.catalog import publish
from billwise.sinks.tables import TableStore
from billwise.sources.landing import Landing
from tests.compare import spark_rows
from tests.conftest import landing


def test_a_name_shows_the_newest_version(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("numbers", spark.range(3))
    database = publish(store)
    begun = spark.table(f"{database}.numbers")
    store.write("numbers", spark.range(5).selectExpr("id", "id * id as square"))
    assert spark.sql(f"select * from {database}.numbers").count() == 3
    publish(store, ["numbers"])
    assert spark.table(f"{database}.numbers").columns == ["id", "square"]
    assert spark.sql(f"select sum(square) from {database}.numbers").first()[0] == 30
    assert begun.count() == 3
    with pytest.raises(FileNotFoundError):
        publish(store, ["letters"])


def test_tables_named(spark):
    query = """
        with a as (select * from First), b as (select * from a join `second` using (id))
        select *, (select max(id) from third) as top, 'from ninth' as text from b -- from tenth
        where id in (select id from a union all select id from fourth) and exists (select 1 from first)"""
    assert tables_named(spark, query) == {"first", "second", "third", "fourth"}
    assert tables_named(spark, "with a as (select * from a) select * from a") == {"a"}
    assert tables_named(spark, "select 1") == set()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_models_rebuild_what_a_refresh_builds(spark, scratch_dir, folder):
    store = TableStore(spark, scratch_dir)
    full_refresh(Landing(spark, landing(folder)), store)
    wanted = {name: (store.read(name).dtypes, spark_rows(store.read(name))) for name in REFRESH_MODELS}
    database = spark.catalog.currentDatabase()
    for models in (REFRESH_MODELS, dict(reversed(REFRESH_MODELS.items()))):
        for name in models:
            store.write(name, store.read(name).limit(0))
        found = {r.table_name: (r.reads, r.row_count) for r in run_sql_models(store, models).collect()}
        assert found == {
            "stg_passed_bills": (["src_bills"], wanted["stg_passed_bills"][1].total()),
            "report_top_sponsors": (["src_legislators", "stg_sponsors"], wanted["report_top_sponsors"][1].total()),
            "report_passed_bills": (["stg_passed_bills", "stg_summaries"], wanted["report_passed_bills"][1].total()),
            "report_influence_scores": (["src_legislators", "stg_committee_members"], wanted["report_influence_scores"][1].total()),
        }
        assert {name: (store.read(name).dtypes, spark_rows(store.read(name))) for name in models} == wanted
    assert spark.catalog.currentDatabase() == database


def test_faulty_models_replace_nothing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("numbers", spark.range(3))
    good = {"more": "select id + 1 as id from numbers"}
    with pytest.raises(ValueError, match="letters"):
        run_sql_models(store, good | {"other": "select * from letters"})
    with pytest.raises(CycleError):
        run_sql_models(store, good | {"a": "select * from b", "b": "select * from a"})
    assert store.names() == ["numbers"]
    run_sql_models(store, {"most": "select max(id) as id from more"} | good)
    assert store.read("most").first().id == 3
