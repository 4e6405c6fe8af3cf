"""Stored tables under their names in Spark's catalog.

Each table is a view on its current version. ``create or replace view`` moves a
name to a new version in one step, with that version's columns, and a query that
has begun stays with the version it began on.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from billwise.sinks.tables import TableStore


def store_database(store: TableStore) -> str:
    """The catalog database of a store; every store has its own."""
    return f"billwise_{hashlib.sha256(store.root.rstrip('/').encode()).hexdigest()[:12]}"


def publish(store: TableStore, names: list[str] | tuple[str, ...] = (), database: str | None = None) -> str:
    """Let SQL read the current versions of ``names`` (all stored tables if empty) and return their database."""
    database = database or store_database(store)
    store.spark.sql(f"create database if not exists `{database}`")
    for name in names or store.names():
        path = store.current(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no complete version under {store.root}")
        store.spark.sql(f"create or replace view `{database}`.`{name}` as select * from parquet.`{path}`")
    return database


def session_in(spark: SparkSession, database: str) -> SparkSession:
    """A session with the settings of ``spark`` in which plain names mean the tables of ``database``.

    ``spark`` itself keeps its current database, so others can go on using it meanwhile.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.catalog.setCurrentDatabase(database)
    return session
