"""Jobs that apply the column functions to whole landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart import functions as fn
from postmart.jobs._common import landing, landing_tables
from postmart.operators.generators import date_spine, generate_series as series
from postmart.operators.relational import broadcast_if_small
from postmart.plans import staging
from postmart.sources.feeds import landed_feed_sales, parse_amount


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A version key for every customer snapshot row: MD5 of id, email and load time."""
    c = landing(spark, tables_dir).customer_snapshots
    key = fn.surrogate_key("customer_id", "email", F.date_format("loaded_timestamp", "yyyy-MM-dd HH:mm:ss"))
    return c.select("customer_id", "email", "loaded_timestamp", key.alias("version_key"))


def reseller_id_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reseller id carried in each listed drop file's name."""
    f = landing(spark, tables_dir).feed_listing
    return f.select("path", "file_name", fn.reseller_id_from_filename("file_name").alias("reseller_id"))


def customer_natural_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The natural customer id '<reseller>-<transaction>' of every CSV feed line."""
    lines = landing(spark, tables_dir).csv_feed_lines
    rid = fn.reseller_id_from_filename("file_name")
    return lines.select("file_name", "line_no", rid.alias("reseller_id"),
                        fn.customer_natural_id(rid, F.col("transaction_id")).alias("natural_id"))


def date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yyyyMMdd date key of every CSV feed line's creation date (NULL if not a real date)."""
    lines = landing(spark, tables_dir).csv_feed_lines
    moment = fn.parse_feed_date("created_date", "yyyy-MM-dd")
    return lines.select("file_name", "line_no", fn.date_key(moment).alias("date_key"))


def commission_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commission of every CSV feed line at its reseller's current rate."""
    t = landing(spark, tables_dir)
    rates = staging.stage_resellers(t.reseller_snapshots).select("reseller_id", "commission_pct")
    lines = t.csv_feed_lines.select("file_name", "line_no",
                                    fn.reseller_id_from_filename("file_name").alias("reseller_id"),
                                    parse_amount("total_amount").alias("total_amount"))
    return (lines.join(broadcast_if_small(rates, staging.LOOKUP_MAX_ROWS), "reseller_id", "left")
            .select("file_name", "line_no", "total_amount", "commission_pct",
                    fn.commission_paid("total_amount", "commission_pct").alias("commission_paid")))


def _units_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per staged product from the latest direct sales and the latest landed feed sales."""
    lt = landing_tables(spark, tables_dir)
    products = staging.stage_products(lt.products, lt.cities).select("product_id")
    direct = (staging.latest_direct_sales(lt.transactions).groupBy("product_id")
              .agg(F.sum("qty").cast("bigint").alias("direct_units")))
    feeds = {}
    for feed in ("csv", "xml"):
        landed = landed_feed_sales(lt.listing, lt.csv_lines, lt.xml_files, feed)
        feeds[feed] = (staging.latest_feed_sales(landed).groupBy("product_id")
                       .agg(F.sum("qty").cast("bigint").alias(f"{feed}_units")))
    return (products.join(direct, "product_id", "left").join(feeds["csv"], "product_id", "left")
            .join(feeds["xml"], "product_id", "left"))


def safe_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total units per product over the three feeds, a missing feed counting as 0."""
    u = _units_by_source(spark, tables_dir)
    return u.select("product_id", "direct_units", "csv_units", "xml_units",
                    fn.safe_add("direct_units", "csv_units", "xml_units").cast("bigint").alias("total_units"))


def safe_subtract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far direct units lead the two reseller feeds, per product (NULL counts as 0)."""
    u = _units_by_source(spark, tables_dir)
    return u.select("product_id", "direct_units", "csv_units", "xml_units",
                    fn.safe_subtract("direct_units", "csv_units", "xml_units").cast("bigint").alias("direct_lead"))


def safe_divide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each staged product's direct units sold on the web channel (NULL when none sold)."""
    lt = landing_tables(spark, tables_dir)
    products = staging.stage_products(lt.products, lt.cities).select("product_id")
    sales = staging.latest_direct_sales(lt.transactions).groupBy("product_id").agg(
        F.sum(F.when(F.col("channel_id") == "CH2", F.col("qty")).otherwise(0)).alias("web_units"),
        F.sum("qty").alias("all_units"))
    j = products.join(sales, "product_id", "left")
    web = F.coalesce("web_units", F.lit(0)).cast("bigint")
    total = F.coalesce("all_units", F.lit(0)).cast("bigint")
    return j.select("product_id", web.alias("web_units"), total.alias("all_units"),
                    fn.safe_divide(web, total).alias("web_share"))


def width_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest direct sales counted per amount bucket: ten buckets over 0 to 100, with
    underflow (0) and overflow (11) buckets."""
    sales = staging.latest_direct_sales(landing(spark, tables_dir).txn_snapshots)
    b = fn.width_bucket("amount", 0, 100, 10)
    return sales.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("sales"))


def url_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host of every page URL."""
    return landing_pages(spark, tables_dir).select("page_id", fn.url_host("url").alias("url_host"))


def url_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path of every page URL."""
    return landing_pages(spark, tables_dir).select("page_id", fn.url_path("url").alias("url_path"))


def url_parameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw utm_source parameter of every page URL."""
    return landing_pages(spark, tables_dir).select("page_id", fn.url_parameter("url", "utm_source").alias("utm_source"))


def landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages (only id and URL are read)."""
    return spark.read.schema("page_id bigint, url string").parquet(f"{tables_dir.rstrip('/')}/pages.parquet")


def slugify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An identifier-safe slug for every distinct product name."""
    names = landing(spark, tables_dir).product_snapshots.select("name").distinct()
    return names.select("name", fn.slugify("name").alias("slug"))


def intervals_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lag of each direct sale: day and month boundaries from its sale date
    (latest version) to its first load."""
    t = landing(spark, tables_dir).txn_snapshots
    latest = staging.latest_direct_sales(t).select("transaction_id", "bought_date")
    first = (t.where(F.col("loaded_timestamp").isNotNull()).groupBy("transaction_id")
             .agg(F.min("loaded_timestamp").alias("first_loaded")))
    j = latest.join(first, "transaction_id")
    return j.select("transaction_id", "bought_date", "first_loaded",
                    fn.intervals_between("bought_date", "first_loaded", "day").alias("days"),
                    fn.intervals_between("bought_date", "first_loaded", "month").alias("months"))


def generate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product numbers 1..N (N the largest 'PA<n>' in the catalogue) that no latest
    direct sale uses."""
    t = landing(spark, tables_dir)
    number = F.regexp_extract("product_id", r"^PA([0-9]+)$", 1).try_cast("bigint")
    bound = t.product_snapshots.where(F.col("product_id").rlike(r"^PA[0-9]+$")).agg(F.max(number)).first()[0]
    numbers = series(spark, int(bound) if bound is not None else 0)
    used = staging.latest_direct_sales(t.txn_snapshots).select("product_id").distinct()
    named = numbers.withColumn("product_id", F.concat(F.lit("PA"), F.col("generated_number").cast("string")))
    return named.join(used, "product_id", "left_anti").select("generated_number")  # 'PA007' is not product 7


def daily_sales_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest direct sales and units per day from 2023-01-01 to 2024-06-30, zero on days
    without sales."""
    spine = date_spine(spark, "day", "2023-01-01", "2024-07-01")
    sales = (staging.latest_direct_sales(landing(spark, tables_dir).txn_snapshots)
             .groupBy(F.col("bought_date").alias("date_day"))
             .agg(F.count(F.lit(1)).alias("sales"), F.sum("qty").alias("units")))
    return (spine.join(sales, "date_day", "left")
            .select("date_day", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))
