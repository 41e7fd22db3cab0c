"""Daily reseller imports: find unregistered files, judge each file whole, append
accepted rows to the landing table, then record every outcome in the registry.

Safe to rerun after a stop: a crash between the landing append and the registry
write leaves rows of files that are still pending. Each run notes its load time
before it lands anything, and forgets it once the registry has all its files. A rerun
reads the landed rows of unfinished runs only, and does not land their files again.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from postmart import schemas
from postmart.plans.tables import TableStore, folder_exists
from postmart.sources import feeds
from postmart.sources.registry import file_outcomes, pending_files, update_file_registry

LANDED_CSV = "landing/csv_sales"
LANDED_XML = "landing/xml_sales"
REGISTRY = "file_registry"
_RUNS = "loaded_timestamp timestamp_ntz"


@dataclass
class ImportResult:
    landed: DataFrame       # rows of this import (all rows stamped with its load time)
    registry: DataFrame     # the registry after the import
    outcomes: DataFrame     # verdict of each pending file
    quarantine: DataFrame   # rejected files


def _landing_path(store: TableStore, table: str) -> str:
    return store.path(table)


def _landed_table(store: TableStore, table: str) -> DataFrame | None:
    if not folder_exists(store.spark, _landing_path(store, table)):
        return None
    schema = StructType(schemas.FEED_SALE.fields + [StructField("load_date", DateType())])
    return store.spark.read.schema(schema).parquet(_landing_path(store, table))


def _note_runs(store: TableStore, table: str, loaded_at: list[datetime]) -> None:
    store.publish(f"imports/unfinished/{table}", store.spark.createDataFrame([(at,) for at in loaded_at], _RUNS).coalesce(1))


def unfinished_runs(store: TableStore, table: str) -> list[datetime]:
    """Load times of the runs that landed rows, or were about to, and didn't finish their registry entries."""
    return sorted(row[0] for row in store.read(f"imports/unfinished/{table}", _RUNS).collect())


def _rows_of_runs(landed: DataFrame, loaded_at: list[datetime]) -> DataFrame:
    """The landed rows of some runs; only the partitions of their load dates are read."""
    return landed.where(F.col("load_date").isin([at.date() for at in loaded_at])
                        & F.col("loaded_timestamp").isin([F.lit(str(at)).cast("timestamp_ntz") for at in loaded_at]))


def files_already_landed(store: TableStore, table: str, names: DataFrame) -> DataFrame:
    """Names among ``names``, all missing from the registry, that have landed rows: files
    of a run that stopped before its registry write."""
    runs, landed = unfinished_runs(store, table), _landed_table(store, table)
    if landed is None or not runs:
        return names.limit(0)
    present = _rows_of_runs(landed, runs).select(F.col("imported_file").alias("file_name")).distinct()
    return names.join(present, "file_name", "left_semi")


def append_landed(store: TableStore, table: str, rows: DataFrame, loaded_at: str | None = None) -> None:
    """Append rows to an append-only landing table partitioned by load date, as an unfinished run.

    ``loaded_at`` is the load time that all rows have; left out, it is looked up in the rows.
    """
    times = ([datetime.fromisoformat(loaded_at)] if loaded_at
             else [row[0] for row in rows.select("loaded_timestamp").distinct().collect()])
    _note_runs(store, table, sorted({*unfinished_runs(store, table), *times}))
    (rows.withColumn("load_date", F.to_date("loaded_timestamp"))
     .write.mode("append").partitionBy("load_date").parquet(_landing_path(store, table)))


def finish_runs(store: TableStore, table: str, registry: DataFrame) -> None:
    """Forget the unfinished runs whose landed files are all validated in the registry.

    A run stays if one of its files has left the drop folder since, and so was not
    registered: the file may come back.
    """
    landed = _rows_of_runs(_landed_table(store, table), unfinished_runs(store, table))
    done = registry.where("validated").select(F.col("filename").alias("imported_file"))
    waiting = landed.select("imported_file", "loaded_timestamp").distinct().join(done, "imported_file", "left_anti")
    _note_runs(store, table, [row[0] for row in waiting.select("loaded_timestamp").distinct().collect()])


def read_landed(store: TableStore, table: str, loaded_at: str) -> DataFrame:
    """The landing rows of one import (partition-pruned by its load date)."""
    landed = _landed_table(store, table)
    at = F.lit(loaded_at).cast("timestamp_ntz")
    if landed is None:
        return store.spark.createDataFrame([], schemas.FEED_SALE)
    return (landed.where((F.col("load_date") == F.to_date(at)) & (F.col("loaded_timestamp") == at))
            .select(*feeds.FEED_SALE_COLUMNS))


def import_csv(store: TableStore, listing: DataFrame, csv_lines: DataFrame, registry: DataFrame,
               loaded_at: str) -> ImportResult:
    """Import the pending CSV files of the listing (``csv_lines`` holds the raw lines
    of the drop folder, as :func:`postmart.sources.drops.read_reseller_csv` reads them)."""
    pending = pending_files(listing, registry, "csv").select("file_name", "extension")
    outcomes = feeds.csv_outcomes(pending, csv_lines.join(pending.select("file_name"), "file_name", "left_semi"))
    outcomes = store.publish("imports/csv_outcomes", outcomes)
    skip = files_already_landed(store, LANDED_CSV, outcomes.select("file_name"))
    to_land = outcomes.where("accepted").select("file_name").join(skip, "file_name", "left_anti")
    rows = feeds.accepted_csv_sales(csv_lines.join(to_land, "file_name", "left_semi"), to_land,
                                    F.lit(loaded_at).cast("timestamp_ntz"))
    append_landed(store, LANDED_CSV, rows, loaded_at)
    new_registry = store.publish(REGISTRY, update_file_registry(registry, file_outcomes(outcomes, loaded_at)))
    finish_runs(store, LANDED_CSV, new_registry)
    return ImportResult(read_landed(store, LANDED_CSV, loaded_at), new_registry, outcomes,
                        feeds.quarantine(outcomes))


def import_xml(store: TableStore, xml_files: DataFrame, registry: DataFrame, loaded_at: str) -> ImportResult:
    """Import the pending XML documents (``file_name, content``)."""
    names = xml_files.select("file_name", F.lit("xml").alias("extension"))
    pending = pending_files(names, registry, "xml").select("file_name", "extension")
    docs = xml_files.join(pending.select("file_name"), "file_name", "left_semi")
    outcomes = store.publish("imports/xml_outcomes", feeds.xml_outcomes(pending, docs))
    skip = files_already_landed(store, LANDED_XML, outcomes.select("file_name"))
    to_land = outcomes.where("accepted").select("file_name").join(skip, "file_name", "left_anti")
    rows = feeds.accepted_xml_sales(docs.join(to_land, "file_name", "left_semi"), to_land,
                                    F.lit(loaded_at).cast("timestamp_ntz"))
    append_landed(store, LANDED_XML, rows, loaded_at)
    new_registry = store.publish(REGISTRY, update_file_registry(registry, file_outcomes(outcomes, loaded_at)))
    finish_runs(store, LANDED_XML, new_registry)
    return ImportResult(read_landed(store, LANDED_XML, loaded_at), new_registry, outcomes,
                        feeds.quarantine(outcomes))
