"""Data-check jobs over the landing tables and the staged warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.jobs._common import landing, landing_tables
from postmart.operators import quality
from postmart.operators.relational import blank_to_null
from postmart.plans import staging, warehouse
from postmart.sources.feeds import landed_feed_sales


def equality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved CSV sales against the latest landed CSV sales, compared as sets both
    ways; the b_minus_a rows are the sales the member joins dropped."""
    lt = landing_tables(spark, tables_dir)
    st = warehouse.stage(lt)
    cols = ["transaction_id", "sales_agent_key", "qty", "total_amount"]
    a = staging.resolve_feed_sales(st.csv_landed, st.products, st.channels, st.resellers).select(*cols)
    b = staging.latest_feed_sales(st.csv_landed).select(
        "transaction_id", F.col("reseller_id").alias("sales_agent_key"), "qty", "total_amount")
    return quality.equality(a, b)


def expression_is_true(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct sale snapshot rows breaking 'amount > 0 and qty between 1 and 9'."""
    t = landing(spark, tables_dir).txn_snapshots
    return quality.expression_is_true(t, "amount > 0 and qty between 1 and 9")


def recency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resellers whose latest landed sale date is more than 7 days before 2024-07-01."""
    lt = landing_tables(spark, tables_dir)
    feeds = [landed_feed_sales(lt.listing, lt.csv_lines, lt.xml_files, f) for f in ("csv", "xml")]
    rows = feeds[0].unionByName(feeds[1]).withColumn("bought_at", F.col("bought_date").cast("timestamp_ntz"))
    return quality.recency(rows, "bought_at", "day", 7, "2024-07-01 00:00:00", by="reseller_id").select(
        "reseller_id", "most_recent", "threshold")


def at_least_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files in which every customer e-mail is empty."""
    lines = blank_to_null(landing(spark, tables_dir).csv_feed_lines)
    return quality.at_least_one(lines, "customer_email", by="file_name")


def not_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose landed versions all carry one and the same price."""
    return quality.not_constant(landing(spark, tables_dir).product_snapshots, "price", by="product_id")


def not_empty_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV feed lines whose customer e-mail is empty after trimming spaces."""
    lines = landing(spark, tables_dir).csv_feed_lines
    return quality.not_empty_string(lines, "customer_email").select("file_name", "line_no", "customer_email")


def cardinality_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids whose row count differs between the snapshots and the staged products."""
    lt = landing_tables(spark, tables_dir)
    return quality.cardinality_equality(lt.products, "product_id",
                                        staging.stage_products(lt.products, lt.cities), "product_id")


def not_null_proportion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load months whose share of customer snapshots with an e-mail is below 97%."""
    c = landing(spark, tables_dir).customer_snapshots.withColumn(
        "load_month", F.date_format("loaded_timestamp", "yyyy-MM"))
    return quality.not_null_proportion(c, "email", 0.97, 1.0, by="load_month")


def relationships_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2024 direct sale rows whose customer id has no customer snapshot."""
    t = landing(spark, tables_dir)
    return quality.relationships_where(
        t.txn_snapshots, "customer_id", t.customer_snapshots, "customer_id",
        from_condition=F.col("bought_date") >= F.lit("2024-01-01").cast("date")
    ).select("transaction_id", "customer_id", "loaded_timestamp")


def mutually_exclusive_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity ranges of product versions (each valid until the next later load of
    the product) that overlap, leave a gap or have no length."""
    p = landing(spark, tables_dir).product_snapshots
    ranges = validity_ranges(p, "product_id", "loaded_timestamp", "2024-07-02 00:00:00")
    return quality.mutually_exclusive_ranges(ranges, "valid_from", "valid_to", partition_by="product_id",
                                             gaps="not_allowed")


def validity_ranges(df: DataFrame, key: str, at: str, open_end: str) -> DataFrame:
    """One range per row: from its ``at`` to the smallest strictly later ``at`` of
    the same key, or ``open_end``. The next load time comes from
    :func:`postmart.operators.quality.neighbours` over the distinct load times,
    so a key with very many versions is not sorted in one task."""
    times = df.select(key, at).distinct().where(F.col(at).isNotNull())
    nxt = quality.neighbours(times, [key], [at], [at], "next").select(
        key, F.col(at).alias("valid_from"), F.col(f"_next_{at}").alias("valid_to"))
    rows = df.select(key, F.col(at).alias("valid_from"))
    j = rows.join(nxt, [key, "valid_from"], "left")
    end = F.lit(open_end).cast("timestamp_ntz")
    return j.select(key, "valid_from",
                    F.when(F.col("valid_from").isNull(), F.lit(None).cast("timestamp_ntz"))
                    .otherwise(F.coalesce("valid_to", end)).alias("valid_to"))


def sequential_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in the serial numbers of direct sales: each id whose predecessor is not id - 1."""
    ids = landing(spark, tables_dir).txn_snapshots.select("transaction_id").distinct()
    return quality.sequential_values(ids, "transaction_id", 1)


def unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(transaction_id, loaded_timestamp) pairs landed more than once."""
    return quality.unique_combination(landing(spark, tables_dir).txn_snapshots,
                                       ["transaction_id", "loaded_timestamp"])


def accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV rows whose quantity is outside 1 to 6."""
    lt = landing_tables(spark, tables_dir)
    rows = landed_feed_sales(lt.listing, lt.csv_lines, lt.xml_files, "csv")
    return quality.accepted_range(rows, "qty", 1, 6).select(
        "imported_file", F.col("record_no").alias("line_no"), "qty")


def not_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forbidden channel ids present in the direct sale snapshots."""
    return quality.not_accepted_values(landing(spark, tables_dir).txn_snapshots, "channel_id",
                                       ["CH4", "CH0", "ch1"])


def column_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel ids that are NULL, repeated, or not CH1/CH2."""
    return quality.column_constraints(landing(spark, tables_dir).channel_snapshots, "channel_id",
                                      not_null=True, unique=True, accepted_values=["CH1", "CH2"])
