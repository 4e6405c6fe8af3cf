"""Versioned tables that are replaced atomically.

A table ``name`` under a store root is a folder of versions::

    <root>/<name>/v<number>_<label>_<random>/part-*.parquet, _SUCCESS

A new version is written into its own fresh folder. Spark's output committer
creates ``_SUCCESS`` only after every task has committed, so a version
becomes visible to readers in one step, when that marker appears. Readers
always open the newest version holding the marker. Consequences:

* a reader running during a write sees the whole previous version;
* a failed write leaves a folder without the marker, which readers ignore,
  so the previous version stays current and unchanged;
* an empty result is a complete version with the full schema;
* several writers may replace one table at once: each reserves a number of its
  own, gets its own rows back, and the greatest complete number is current.

The Parquet footers of a version record its number of rows, which ``row_counts``
lists. Old versions are kept; removing them is a retention decision for the
operator, since a reader may still be scanning one. Paths go through the
Hadoop FileSystem of the session, so the same code works on local disk,
HDFS or object stores.
"""

from __future__ import annotations

import hashlib
import random
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def default_store_root(spark: SparkSession, landing: str) -> str:
    """The store of the tables built from ``landing``, under the session's warehouse folder.

    Every landing folder has its own, so that none serves another's tables.
    """
    landing = landing.rstrip("/")
    digest = hashlib.sha256(landing.encode()).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/billwise/{landing.rsplit('/', 1)[-1]}-{digest}"


@dataclass
class TableStore:
    """Atomically replaced Parquet tables under one root folder."""

    spark: SparkSession
    root: str

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def table_dir(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _folders(self, name: str) -> list:
        """Paths of all version folders of ``name``, complete or not."""
        fs, p = self._fs_path(self.table_dir(name))
        if not fs.exists(p):
            return []
        found = [status.getPath() for status in fs.listStatus(p) if status.isDirectory()]
        return [path for path in found if path.getName().startswith("v")]

    def names(self) -> list[str]:
        """The tables of the store that have a complete version."""
        fs, p = self._fs_path(self.root)
        if not fs.exists(p):
            return []
        folders = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
        return sorted(name for name in folders if self.exists(name))

    def versions(self, name: str) -> list[str]:
        """Complete versions of ``name``, oldest first."""
        fs, _ = self._fs_path(self.root)
        path_type = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        done = [p.toString() for p in self._folders(name) if fs.exists(path_type(p, SUCCESS_MARKER))]
        return sorted(done, key=lambda s: s.rsplit("/", 1)[-1])

    def current(self, name: str) -> str | None:
        """Path of the current (newest complete) version, or None."""
        v = self.versions(name)
        return v[-1] if v else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        """The current version of ``name``."""
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        return self.spark.read.parquet(path)

    def read_or(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The current version of ``name``, or what ``build`` makes while there is none."""
        path = self.current(name)
        return self.spark.read.parquet(path) if path else build()

    def has_version(self, name: str, label: str) -> bool:
        """True when a complete version with this ``label`` exists."""
        return any(v.rsplit("/", 1)[-1].split("_")[1] == label for v in self.versions(name))

    def _reserve(self, name: str, label: str) -> str:
        """Create the folder of a new version, whose number no other version of ``name`` has.

        A writer first creates its folder and then looks for others with the same
        number. Of two writers that meet, at least the later one sees the other and
        tries again, so no number is kept twice, on any file system.
        """
        step = 1
        while True:
            number = max((_number(p.getName()) for p in self._folders(name)), default=0) + step
            fs, path = self._fs_path(f"{self.table_dir(name)}/v{number:013d}_{label}_{uuid.uuid4().hex[:8]}")
            fs.mkdirs(path)
            rivals = [p for p in self._folders(name) if _number(p.getName()) == number and p.getName() != path.getName()]
            if not rivals:
                return path.toString()
            fs.delete(path, False)
            step = random.randint(1, 16)

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (), label: str = "") -> str:
        """Write ``df`` as the new version of ``name`` and return that version's path.

        ``label`` (without underscores) lets a writer find its own version again.
        """
        path = self._reserve(name, label)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (), label: str = "") -> int:
        """Write ``df`` as the new version of ``name`` and return the rows written."""
        return self.spark.read.parquet(self.write(name, df, partition_by, label)).count()

    def replace_and_read(self, name: str, df: DataFrame) -> DataFrame:
        """Replace ``name`` with ``df`` and return the version just written, whatever others write meanwhile."""
        return self.spark.read.schema(df.schema).parquet(self.write(name, df))

    def read_all(self, name: str, schema: str) -> DataFrame:
        """The rows of all complete versions of ``name`` together, for tables that grow by ``write`` and are never replaced."""
        versions = self.versions(name)
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*versions)

    def row_counts(self, name: str) -> DataFrame:
        """(table_name, version, row_count) of every complete version of ``name`` that has rows, without scanning them."""
        version = F.regexp_extract("_metadata.file_path", r"/(v\d{13}_[^/]*)/", 1)
        rows = self.spark.read.option("recursiveFileLookup", True).parquet(*self.versions(name))
        counts = rows.groupBy(version.alias("version")).agg(F.count(F.lit(1)).alias("row_count"))
        return counts.select(F.lit(name).alias("table_name"), "version", "row_count")


def _number(version: str) -> int:
    return int(version[1:].split("_")[0])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    ``spark.checkpoint.dir`` (or the context's checkpoint directory) is used
    as given; only when neither is set does a folder under the warehouse serve,
    and it is then registered with the context.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/billwise/_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def fresh_run_folder(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unused folder for one run of ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/billwise-{kind}/{name}/{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
