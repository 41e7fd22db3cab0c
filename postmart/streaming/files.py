"""Land every new reseller CSV and XML file exactly once, across restarts.

Each drop folder is a file stream of whole files (``wholetext``), processed in
modification-time order. A micro-batch judges each of its files whole, appends
accepted rows to the landing table and rejected file names to a quarantine
table. Both writes go to folders named by the batch id and replace them on a
replay, so a batch re-run after a crash never duplicates rows; the checkpoint
makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart import schemas
from postmart.plans.tables import folder_exists
from postmart.session import few_listing_tasks
from postmart.sources import feeds
from postmart.sources.drops import csv_text_to_lines

LANDING_CSV = "csv_sales"
LANDING_XML = "xml_sales"
QUARANTINE = "quarantine"


def _file_stream(spark: SparkSession, folder: str, glob: str, max_files: int) -> DataFrame:
    stream = (spark.readStream.format("text").option("pathGlobFilter", glob)
              .option("maxFilesPerTrigger", max_files).text(folder, wholetext=True))
    return stream.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def land_csv_batch(files: DataFrame, batch_id: int, landing_root: str) -> None:
    """Judge and land one micro-batch of whole CSV files."""
    now = F.localtimestamp().cast("timestamp_ntz")
    parsed = feeds.parse_csv_lines(csv_text_to_lines(files)).persist()   # one micro-batch, read once for both writes
    try:
        verdicts = feeds.csv_file_outcomes(parsed)
        accepted = verdicts.where(F.col("bad_records") == 0).select(F.col("file_name").alias("imported_file"))
        rows = (parsed.join(accepted, "imported_file", "left_semi").withColumn("loaded_timestamp", now)
                .select(*feeds.FEED_SALE_COLUMNS))
        _write_batch(rows, f"{landing_root}/{LANDING_CSV}", batch_id)
        rejected = verdicts.where(F.col("bad_records") > 0).select(
            "file_name", F.lit("csv").alias("extension"), "record_count", "bad_records")
        _write_batch(rejected, f"{landing_root}/{QUARANTINE}/feed=csv", batch_id)
    finally:
        parsed.unpersist()


def land_xml_batch(files: DataFrame, batch_id: int, landing_root: str) -> None:
    """Judge and land one micro-batch of whole XML files."""
    now = F.localtimestamp().cast("timestamp_ntz")
    checked = feeds.check_xml_documents(files).persist()   # one micro-batch, parsed once for both writes
    try:
        rows = (feeds.xml_records(checked).withColumn("loaded_timestamp", now)
                .select(*feeds.FEED_SALE_COLUMNS))
        _write_batch(rows, f"{landing_root}/{LANDING_XML}", batch_id)
        rejected = checked.where(~F.col("accepted")).select(
            "file_name", F.lit("xml").alias("extension"), "record_count", "bad_records")
        _write_batch(rejected, f"{landing_root}/{QUARANTINE}/feed=xml", batch_id)
    finally:
        checked.unpersist()


def stream_reseller_files(spark: SparkSession, csv_folder: str, xml_folder: str, landing_root: str,
                          checkpoint_root: str, max_files_per_trigger: int = 200, available_now: bool = True):
    """Start (and, with ``available_now``, run to completion) the two landing streams.

    Returns the two streaming queries. Rerunning with the same checkpoint lands
    only files that arrived since.
    """
    queries = []
    with few_listing_tasks(spark):  # a micro-batch names each of its files
        for folder, glob, fn, name in ((csv_folder, "*.csv", land_csv_batch, "csv"),
                                       (xml_folder, "*.xml", land_xml_batch, "xml")):
            stream = _file_stream(spark, folder, glob, max_files_per_trigger)
            writer = (stream.writeStream.queryName(f"land_{name}_files")
                      .foreachBatch(lambda df, bid, fn=fn: fn(df, bid, landing_root))
                      .option("checkpointLocation", f"{checkpoint_root}/{name}"))
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
            queries.append(writer.start())
        if available_now:
            for q in queries:
                q.awaitTermination()
    return queries


def read_landed_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """All rows landed by the streams (both feeds)."""
    parts = []
    for table in (LANDING_CSV, LANDING_XML):
        path = f"{landing_root}/{table}"
        if folder_exists(spark, path):  # a feed that has landed nothing yet has no folder
            parts.append(spark.read.schema(schemas.FEED_SALE).parquet(path).select(*feeds.FEED_SALE_COLUMNS))
    if not parts:
        return spark.createDataFrame([], schemas.FEED_SALE)
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]


def read_quarantine(spark: SparkSession, landing_root: str) -> DataFrame:
    """Files rejected whole by the streams."""
    return spark.read.parquet(f"{landing_root}/{QUARANTINE}")
