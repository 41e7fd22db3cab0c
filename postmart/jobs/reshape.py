"""Reshaping and lookup jobs: column selection, blanks, scalars, value lists,
pivots, grouping, deduplication and unions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.jobs._common import landing
from postmart.operators import relational as rel
from postmart.plans import staging


def star_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer snapshots without e-mail and load time, columns prefixed 'c_'."""
    return rel.star(landing(spark, tables_dir).customer_snapshots, exclude=["EMAIL", "Loaded_Timestamp"],
                    prefix="c_")


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV feed lines with every empty text turned into NULL."""
    return rel.blank_to_null(landing(spark, tables_dir).csv_feed_lines)


def with_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged channels with the newest load time of channel 'CH9' sales attached
    (default 2023-01-01 when there is none)."""
    t = landing(spark, tables_dir)
    query = (t.txn_snapshots.where(F.col("channel_id") == "CH9")
             .orderBy(F.col("loaded_timestamp").desc()).select("loaded_timestamp"))
    return rel.with_scalar(staging.stage_channels(t.channel_snapshots), query, "last_direct_load",
                           default=F.lit("2023-01-01 00:00:00").cast("timestamp_ntz"))


def column_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent sales-channel spellings of 2024 CSV feed lines."""
    lines = landing(spark, tables_dir).csv_feed_lines
    return rel.column_values(lines, "sales_channel", max_records=5,
                             where=F.col("created_date").startswith("2024"))


def pivot_units_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of the latest direct sales per product, one column per channel, 0 when none."""
    sales = staging.latest_direct_sales(landing(spark, tables_dir).txn_snapshots)
    out = rel.pivot(sales, "product_id", "channel_id", ["CH1", "CH2", "CH3"], agg="sum", prefix="units_",
                    then_value="qty", else_value=0)
    return out.select("product_id", *[F.col(c).cast("bigint").alias(c) for c in out.columns if c != "product_id"])


def unpivot_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reseller snapshots as (field_name, value) rows per reseller and load time."""
    return rel.unpivot(landing(spark, tables_dir).reseller_snapshots, cast_to="string",
                       exclude=["reseller_id", "loaded_timestamp"])


def group_by_leading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and units per (channel_id, product_id) of all landed direct sale rows."""
    t = landing(spark, tables_dir).txn_snapshots.select("channel_id", "product_id", "qty")
    return rel.group_by_leading(t, 2, F.count(F.lit(1)).alias("rows"), F.sum("qty").cast("bigint").alias("units"))


def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last line of each transaction id within each CSV file."""
    return rel.deduplicate(landing(spark, tables_dir).csv_feed_lines, ["file_name", "transaction_id"],
                           "line_no desc")


def union_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel, product and reseller snapshots in one table, tagged with their source."""
    t = landing(spark, tables_dir)
    return rel.union_relations([t.channel_snapshots, t.product_snapshots, t.reseller_snapshots],
                               ["channel_snapshots", "product_snapshots", "reseller_snapshots"])
