"""Versioned Parquet tables: write a new version, then switch readers to it.

Parquet cannot be updated in place, and a table cannot be overwritten while a
plan still reads it. Each publish therefore writes a complete new version
folder; readers take the newest version whose ``_SUCCESS`` marker exists, so
a half-written version is never seen. One writer per table is assumed.

A large table can be kept in parts, such as months. Its version is then a short list
of part folders, and a new version lists the folders of unchanged parts again instead
of writing their rows anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Jobs of one step that run at the same time.
JOBS_AT_ONCE = 4

#: Warehouse keys are hexadecimal digests, which this codec stores in about half the space.
CODEC = "zstd"

#: Name of the folders that hold a part each, ``table_part=<number>``.
_PART = "table_part"


def together(spark: SparkSession, jobs: Iterable[Callable]) -> list:
    """Run jobs that don't depend on each other at the same time; returns their results in order.

    All of them end before the first error, if any, is raised, so one that fails
    leaves the others' tables complete.
    """
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _folders(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory())


def _attempts(spark: SparkSession, folder: str) -> list[str]:
    """All version folders, complete or not."""
    return [name for name in _folders(spark, folder) if name.startswith("v") and name[1:].isdigit()]


def _versions(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in _attempts(spark, folder) if folder_exists(spark, f"{folder}/{name}/_SUCCESS")]


class TableStore:
    """A folder of versioned tables (``<root>/<table>/v<nnnnnn>``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def current_version(self, table: str) -> str | None:
        versions = _versions(self.spark, self.path(table))
        return versions[-1] if versions else None

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """The current version, or an empty table of ``schema`` when none exists yet."""
        version = self.current_version(table)
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"table {table!r} has no version in {self.root}")
            return self.spark.createDataFrame([], schema)
        parts = self.parts(table)
        return self._read([f"{self.path(table)}/{version}"] if parts is None else list(parts.values()), schema)

    def _read(self, folders: list[str], schema: StructType | str | None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*folders)

    def tables(self, folder: str) -> list[str]:
        """Names of the tables directly below ``folder`` that have a complete version."""
        return [name for name in _folders(self.spark, self.path(folder)) if self.exists(f"{folder}/{name}")]

    def read_all(self, tables: list[str]) -> DataFrame:
        """The current versions of tables of one schema, as one table."""
        paths = [f"{self.path(table)}/{self.current_version(table)}" for table in tables]  # none is kept in parts
        return self.spark.read.schema(self.read(tables[0]).schema).parquet(*paths)

    def _next_version(self, table: str) -> str:
        """A name that no write has used yet; folders that an interrupted one left behind keep theirs."""
        used = _attempts(self.spark, self.path(table)) + _attempts(self.spark, f"{self.path(table)}/parts")
        return f"v{max((int(name[1:]) for name in used), default=0) + 1:06d}"

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's next version and return that version, read back."""
        target = f"{self.path(table)}/{self._next_version(table)}"
        df.write.mode("errorifexists").parquet(target, compression=CODEC)
        return self.spark.read.schema(df.schema).parquet(target)

    def parts(self, table: str) -> dict[int, str] | None:
        """The folder of each part of the current version; None if the table isn't kept in parts."""
        version = self.current_version(table)
        if version is None or not folder_exists(self.spark, f"{self.path(table)}/parts/{version}"):
            return None
        listed = self.spark.read.schema("part int, folder string").parquet(f"{self.path(table)}/{version}")
        return {row.part: f"{self.path(table)}/parts/{row.folder}" for row in listed.collect()}

    def read_parts(self, table: str, numbers: Iterable[int], schema: StructType) -> DataFrame:
        """The rows of some parts only. Numbers that the table has no part for add nothing."""
        parts = self.parts(table) or {}
        folders = [parts[number] for number in numbers if number in parts]
        return self._read(folders, schema) if folders else self.spark.createDataFrame([], schema)

    def publish_parts(self, table: str, df: DataFrame, part: Column, replaced: Iterable[int] | None = None,
                      columns: list[Column] | None = None) -> DataFrame:
        """Publish a version in parts, where the integer ``part`` tells the part of a row (NULL counts as 0).

        ``df`` holds all rows of the parts numbered in ``replaced``, and those parts'
        former rows go. Every other part stays as it is, in the folder it has. Without
        ``replaced``, ``df`` is the whole table. There must be few parts, as with months:
        their list passes through the driver. The table's ``columns`` (those of ``df``
        unless given) are computed once the rows are dealt out to their parts, so that
        wide derived ones don't travel.
        """
        kept = {} if replaced is None else self.parts(table) or {}
        version = self._next_version(table)
        written = f"{self.path(table)}/parts/{version}"
        numbered = df.withColumn(_PART, F.coalesce(part.cast("int"), F.lit(0))).hint("rebalance", F.col(_PART))
        columns = columns or df.columns
        numbered.select(*columns, _PART).write.mode("errorifexists").partitionBy(_PART).parquet(written, compression=CODEC)
        gone = {-1, *(replaced or ())}
        folders = {number: "/".join(folder.rsplit("/", 2)[1:]) for number, folder in kept.items() if number not in gone}
        folders |= {int(name.partition("=")[2]): f"{version}/{name}" for name in _folders(self.spark, written) if "=" in name}
        if not folders:  # part -1 of a table without rows keeps its columns
            df.limit(0).select(*columns).write.parquet(f"{written}/{_PART}=-1")
            folders[-1] = f"{version}/{_PART}=-1"
        self.spark.createDataFrame(sorted(folders.items()), "part int, folder string").coalesce(1) \
            .write.mode("errorifexists").parquet(f"{self.path(table)}/{version}")
        return self.read(table, df.select(*columns).schema)
