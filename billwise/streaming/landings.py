"""Structured Streaming jobs over landed rows as they arrive.

Landing tables grow by appending files. These jobs read them as file
streams and keep derived tables current:

* ``latest_bill_status``: each bill's newest status; late rows with an older
  fetch time never replace a newer one, repeats change nothing.
* ``newly_passed_bills``: each bill once, from the earliest passed entry seen.
* ``request_outcomes_hourly``: requests and failures per service and UTC hour.
* ``dedupe_responses``: sponsor responses with each request exactly once.

The first two publish through ``foreachBatch`` into a versioned table: each
micro-batch's merge state is combined with the stored state and written as a
version tagged with the batch id. A batch replayed after a failure finds its
version already complete and skips it, so restarts from the checkpoint
neither lose nor repeat updates. The hourly counts use Spark's own streaming
aggregation state; the de-duplication keeps the request ids seen so far and uses
the exactly-once file sink. Rows count however late they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise import config
from billwise.functions import status_as_int
from billwise.sinks.tables import TableStore
from billwise.sources.responses import request_ok

BILL_KEY = ["requested_session", "bill_id"]


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of landing table ``name`` under ``folder``.

    A landing table may be a single file or a folder of files; both are
    matched by name, so new files appended under the folder are picked up.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _merge_into(store: TableStore, name: str, merge: Callable[[DataFrame, DataFrame], DataFrame], checkpoint: str):
    """A foreachBatch function that merges each batch's state into stored table ``name``.

    A batch is known by its number and its stream, which is the checkpoint
    folder: a repeated batch is skipped, and a new stream starts anew.
    """
    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex

    def write(batch: DataFrame, batch_id: int) -> None:
        label = f"{stream}-{batch_id}"
        if store.has_version(name, label):
            return
        merged = merge(store.read(name), batch) if store.exists(name) else batch
        store.replace(name, merged, label=label)

    return write


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# Latest status per bill


def latest_status_state(entries: DataFrame) -> DataFrame:
    """Per bill, the entry with the greatest (fetched_at, snapshot_id), as a struct."""
    version = F.struct(
        F.col("fetched_at").alias("fetched_at"),
        F.col("snapshot_id").alias("snapshot_id"),
        F.col("number").alias("number"),
        F.col("status").alias("status"),
        F.col("last_action").alias("last_action"),
        F.col("last_action_date").alias("last_action_date"),
    )
    return entries.where(F.col("bill_id").isNotNull()).groupBy(*BILL_KEY).agg(F.max(version).alias("latest"))


def merge_latest_status(current: DataFrame, update: DataFrame) -> DataFrame:
    joined = current.alias("a").join(update.alias("b"), BILL_KEY, "full_outer")
    return joined.select(*BILL_KEY, F.greatest(F.col("a.latest"), F.col("b.latest")).alias("latest"))


def latest_status_table(state: DataFrame) -> DataFrame:
    return state.select(
        *BILL_KEY,
        F.col("latest.number").alias("number"),
        status_as_int("latest.status").alias("status"),
        F.col("latest.last_action").alias("last_action"),
        F.col("latest.last_action_date").alias("last_action_date"),
        F.col("latest.fetched_at").alias("as_of"),
    )


def latest_bill_status(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, name: str = "latest_bill_status"
) -> DataFrame:
    """Run the latest-status stream over everything landed so far; return the current table."""
    entries = stream_table(spark, landing, "bill_entries")

    def write(batch: DataFrame, batch_id: int) -> None:
        _merge_into(store, name, merge_latest_status, checkpoint)(latest_status_state(batch), batch_id)

    _run(entries.writeStream.foreachBatch(write), checkpoint)
    return latest_status_table(store.read(name))


# Newly passed bills


def first_passed_state(entries: DataFrame) -> DataFrame:
    """Per bill, the earliest status-4 entry: (fetched_at, later snapshot first, number)."""
    passed = entries.where(
        F.col("bill_id").isNotNull() & (status_as_int("status") == config.PASSED_STATUS)
    )
    first = F.struct(
        F.col("fetched_at").alias("fetched_at"),
        (-F.col("snapshot_id")).alias("neg_snapshot"),
        F.col("number").alias("number"),
    )
    return passed.groupBy(*BILL_KEY).agg(F.min(first).alias("first"))


def merge_first_passed(current: DataFrame, update: DataFrame) -> DataFrame:
    joined = current.alias("a").join(update.alias("b"), BILL_KEY, "full_outer")
    return joined.select(*BILL_KEY, F.least(F.col("a.first"), F.col("b.first")).alias("first"))


def first_passed_table(state: DataFrame) -> DataFrame:
    return state.select(
        *BILL_KEY,
        F.col("first.number").alias("number"),
        F.col("first.fetched_at").alias("first_passed_at"),
    )


def newly_passed_bills(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, name: str = "newly_passed_bills"
) -> DataFrame:
    """Run the newly-passed stream; each bill is held once, with its earliest passed entry."""
    entries = stream_table(spark, landing, "bill_entries")

    def write(batch: DataFrame, batch_id: int) -> None:
        _merge_into(store, name, merge_first_passed, checkpoint)(first_passed_state(batch), batch_id)

    _run(entries.writeStream.foreachBatch(write), checkpoint)
    return first_passed_table(store.read(name))


# Hourly request outcomes


def request_outcomes_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Hourly requests and failures per service from the three response streams."""
    parts = []
    for service, table in config.RESPONSE_TABLES.items():
        s = stream_table(spark, landing, table).select(
            F.lit(service).alias("service"), "request_id", "fetched_at", (~request_ok()).alias("failed")
        )
        parts.append(s)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.dropDuplicates(["service", "request_id"])
    return rows.groupBy("service", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("failures")
    ).select("service", F.col("w.start").alias("window_start"), "requests", "failures")


def merge_window_counts(current: DataFrame, update: DataFrame) -> DataFrame:
    """Replace the counts of every window present in ``update``."""
    key = ["service", "window_start"]
    kept = current.join(update.select(*key), key, "left_anti")
    return kept.unionByName(update)


def request_outcomes_hourly(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    name: str = "request_outcomes_hourly",
) -> DataFrame:
    """Run the hourly outcome stream in update mode; return the stored window counts."""
    counts = request_outcomes_stream(spark, landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        _merge_into(store, name, merge_window_counts, checkpoint)(batch, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return store.read(name)


# Exactly-once response landing


def dedupe_responses(
    spark: SparkSession, landing: str, output: str, checkpoint: str
) -> DataFrame:
    """Land sponsor responses with each request id once, through the exactly-once file sink.

    However late a row is, it lands; the request ids seen so far are the state.
    """
    rows = stream_table(spark, landing, "sponsor_responses")
    unique = rows.dropDuplicates(["request_id"])
    _run(unique.writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output)
