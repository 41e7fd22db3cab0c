"""The file registry: which drop files were processed and validated, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pending_files(files: DataFrame, registry: DataFrame, extension: str, stage: str = "validated",
                  name_column: str = "file_name") -> DataFrame:
    """Files of ``extension`` with no registry row (same exact name and extension)
    marked true in ``stage`` ('processed' or 'validated').

    ``files`` is the drop-folder listing (or any frame of file names). Names compare
    exactly; registry rows under names that match no file change nothing.
    """
    if stage not in ("processed", "validated"):
        raise ValueError("stage must be 'processed' or 'validated'")
    done = registry.where(F.col(stage) & (F.col("extension") == extension)).select(
        F.col("filename").alias(name_column))
    listed = files.where(F.col("extension") == extension) if "extension" in files.columns else files
    return listed.join(done, name_column, "left_anti")


def file_outcomes(outcomes: DataFrame, loaded_at: str) -> DataFrame:
    """Registry rows from file verdicts (``file_name, extension, record_count, accepted``).

    CSV files are processed, and validated when accepted. XML files are processed
    and validated only when accepted with at least one record, so an empty
    document is retried on the next run.
    """
    xml_ok = F.col("accepted") & (F.coalesce(F.col("record_count"), F.lit(0)) > 0)
    is_csv = F.col("extension") == "csv"
    return outcomes.select(
        F.col("file_name").alias("filename"), "extension",
        F.lit(loaded_at).cast("timestamp_ntz").alias("load_date"),
        F.when(is_csv, F.lit(True)).otherwise(xml_ok).alias("processed"),
        F.when(is_csv, F.col("accepted")).otherwise(xml_ok).alias("validated"))


def update_file_registry(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Upsert outcome rows by exact file name: an outcome replaces ``processed``,
    ``validated`` and ``load_date`` of an existing row (its extension stays) or
    inserts a new row; registry rows without an outcome are kept unchanged."""
    o = outcomes.select("filename", F.col("extension").alias("_ext"), "load_date", "processed", "validated")
    kept = registry.join(o.select("filename"), "filename", "left_anti")
    known = registry.select("filename", F.col("extension").alias("_known_ext"))
    updated = o.join(known, "filename", "left").select(
        "filename", F.coalesce("_known_ext", "_ext").alias("extension"), "load_date", "processed", "validated")
    return kept.select("filename", "extension", "load_date", "processed", "validated").unionByName(updated)


def pending_drop_files(spark, path: str, registry: DataFrame, extension: str, stage: str = "validated") -> DataFrame:
    """Files of ``extension`` in the drop folder at ``path`` that the registry does not
    yet mark in ``stage``. The folder is listed without reading file contents."""
    from postmart.sources.drops import list_drop
    return pending_files(list_drop(spark, path), registry, extension, stage)
