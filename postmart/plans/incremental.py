"""Incremental staging: append only the sales landed after each feed's high-water mark.

The target is an append-only Parquet table of fact-shaped rows plus ``feed`` and
the landing ``loaded_timestamp`` of the chosen version. Each feed keeps its own
mark, the greatest landing time already in the target for that feed; a NULL
mark (empty target, even an existing one) loads everything. The mark is applied
as a literal, so the filter reaches the landing scan. Earlier rows are never
rewritten: a sale changed after a run appears again with its newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postmart import schemas
from postmart.operators.relational import after_high_water_mark
from postmart.plans import staging
from postmart.plans.warehouse import LandingTables, Staged

INCREMENTAL_SALES = StructType(
    [f for f in schemas.FACT_SALES.fields if f.name != "loaded_timestamp"]
    + [StructField("feed", StringType()), StructField("loaded_timestamp", schemas.FACT_SALES["loaded_timestamp"].dataType)]
)


def append_new_rows(spark: SparkSession, path: str, schema: StructType, source: DataFrame, transform,
                    column: str = "loaded_timestamp", target_filter=None) -> DataFrame:
    """Append to the Parquet table at ``path`` the transform of the source rows
    strictly newer than the table's greatest ``column`` (among the target rows
    matching ``target_filter``); the first run, or an empty table, takes every
    source row. Earlier rows are never rewritten. Returns the appended rows."""
    target = read_table_or_empty(spark, path, schema)
    if target_filter is not None:
        target = target.where(target_filter)
    fresh = transform(after_high_water_mark(source, target, column)).select(*schema.fieldNames())
    fresh.write.mode("append").parquet(path)
    return fresh


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path`` with ``schema``, or an empty one when none exists."""
    from postmart.plans.tables import _fs
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_target(spark: SparkSession, path: str) -> DataFrame:
    """The append-only staged sales, or an empty table."""
    return read_table_or_empty(spark, path, INCREMENTAL_SALES)


def incremental_batch(target: DataFrame, direct: DataFrame, csv_landed: DataFrame, xml_landed: DataFrame,
                      staged: Staged, customers: DataFrame) -> DataFrame:
    """The rows one incremental run appends: per feed, landing rows strictly newer
    than that feed's mark, resolved (latest version per key within the run)."""
    parts = []
    for feed, rows in (("direct", direct), ("csv", csv_landed), ("xml", xml_landed)):
        fresh = after_high_water_mark(rows, target.where(F.col("feed") == feed), "loaded_timestamp")
        if feed == "direct":
            resolved = staging.resolve_direct_sales(fresh, staged.products, staged.channels, customers,
                                                    keep_landing_time=True)
        else:
            resolved = staging.resolve_feed_sales(fresh, staged.products, staged.channels, staged.resellers,
                                                  keep_landing_time=True)
        parts.append(resolved.withColumn("feed", F.lit(feed)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(*INCREMENTAL_SALES.fieldNames())


def append_incremental(spark: SparkSession, path: str, landing: LandingTables, staged: Staged) -> DataFrame:
    """Run one incremental load into the target at ``path`` and return the target."""
    target = read_target(spark, path)
    batch = incremental_batch(target, landing.transactions, staged.csv_landed, staged.xml_landed, staged,
                              landing.customers)
    batch.write.mode("append").parquet(path)
    return read_target(spark, path)
