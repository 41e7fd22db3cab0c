"""Daily reseller exports: sales split into one CSV or XML folder per reseller and
day, with transactions renumbered per reseller in day order.

Numbering never sorts a reseller's sales in one task: sales are counted per
(reseller, day, bucket), running offsets are taken over that small count table,
and each bucket numbers its own rows. Ids are therefore exactly 0..n-1 per
reseller, and every id of an earlier day is smaller than every id of a later day.
Files are written after a ``rebalance`` on (reseller, day): AQE coalesces small
days into few tasks and splits a busy day over several, each writing its own
file into that day's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postmart.schemas import CSV_FIELDS, CSV_HEADER
from postmart.session import few_listing_tasks

# Buckets per (reseller, day) used to spread a busy day over several tasks.
NUMBER_BUCKETS = 16


def _rebalance(df: DataFrame) -> DataFrame:
    """Spread the rows of each (reseller, day) folder over the cluster before
    writing: one file per folder normally, several for a busy day."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance", slots, "reseller_id", "day")


def number_per_reseller(sales: DataFrame, prefix: str, reseller: str = "reseller_id", day: str = "day",
                        tie: str = "transaction_id", buckets: int = NUMBER_BUCKETS) -> DataFrame:
    """Replace ``transaction_id`` by '<prefix><n>', n counting from 0 per reseller in day order."""
    b = (F.abs(F.xxhash64(*[F.col(c) for c in sales.columns])) % buckets).cast("int")
    with_bucket = sales.withColumn("_bucket", b)
    counts = with_bucket.groupBy(reseller, day, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(reseller).orderBy(day, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    local = Window.partitionBy(reseller, day, "_bucket").orderBy(F.col(tie).asc_nulls_last(),
                                                                *[F.col(c) for c in sales.columns if c != tie])
    numbered = (with_bucket.join(offsets, [reseller, day, "_bucket"])
                .withColumn("_rn", F.row_number().over(local)))
    ident = F.concat(F.lit(prefix), (F.col("_offset") + F.col("_rn") - 1).cast("string"))
    return numbered.withColumn(tie, ident).drop("_bucket", "_offset", "_rn")


def export_daily_csv(sales: DataFrame, path: str) -> None:
    """Write landed CSV sales (``FEED_SALE`` columns) as headered UTF-8 CSV, one
    folder per reseller and day (``reseller_id=<id>/day=<date>``); fields are quoted
    only when they hold a comma or quote, and quotes are doubled."""
    rows = sales.withColumn("day", F.col("bought_date"))
    rows = number_per_reseller(rows, "TC")
    source = {
        "transaction_id": F.col("transaction_id"), "product_name": F.col("product_name"),
        "product_id": F.col("product_id"), "quantity": F.col("qty").cast("string"),
        "total_amount": F.col("total_amount").cast("string"), "sales_channel": F.col("sales_channel"),
        "customer_first_name": F.col("customer_first_name"), "customer_last_name": F.col("customer_last_name"),
        "customer_email": F.col("customer_email"), "series_city": F.col("office_location"),
        "created_date": F.date_format("bought_date", "yyyy-MM-dd"),
    }
    header = CSV_HEADER.split(",")
    out = rows.select("reseller_id", "day", *[source[f].alias(h) for f, h in zip(CSV_FIELDS, header)])
    (_rebalance(out).write.mode("errorifexists").partitionBy("reseller_id", "day")
     .option("header", "true").option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_daily_csv(spark, path: str) -> DataFrame:
    """Read an export back: reseller and day from the folders, typed quantity and
    amount. Files are split with the same CSV rules the feed reader uses, so ''
    stays ''."""
    from postmart.sources.drops import csv_text_to_lines, read_whole_files

    with few_listing_tasks(spark):
        files = read_whole_files(spark, path, "*.csv").select("file_name", "content", "file_path")
    lines = csv_text_to_lines(files)
    return lines.select(
        F.regexp_extract("file_path", r"reseller_id=([^/]+)/", 1).try_cast("bigint").alias("reseller_id"),
        F.regexp_extract("file_path", r"day=([^/]+)/", 1).try_cast("date").alias("day"),
        "transaction_id", "product_name", "product_id",
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("total_amount").try_cast("decimal(18,2)").alias("total_amount"),
        "sales_channel", "customer_first_name", "customer_last_name", "customer_email",
        "series_city", "created_date")


def export_daily_xml(sales: DataFrame, path: str) -> None:
    """Write landed XML sales as ``<transactions>`` documents of
    ``<transaction date=... reseller-id=...>`` elements with the feed's children
    and a nested ``<customer>``, one folder per reseller and day. Markup
    characters are escaped and non-ASCII text kept (UTF-8)."""
    rows = number_per_reseller(sales.withColumn("day", F.col("bought_date")), "TX")
    out = rows.select(
        "reseller_id", "day",
        F.date_format("bought_date", "yyyyMMdd").alias("_date"),
        F.col("reseller_id").cast("string").alias("_reseller-id"),
        F.col("transaction_id").alias("transactionId"),
        F.col("product_name").alias("productName"),
        F.col("product_id").alias("productID"),
        F.col("qty").cast("string").alias("qty"),
        F.col("total_amount").cast("string").alias("totalAmount"),
        F.col("sales_channel").alias("salesChannel"),
        F.struct(F.col("customer_first_name").alias("firstname"), F.col("customer_last_name").alias("lastname"),
                 F.col("customer_email").alias("email")).alias("customer"),
        F.date_format("bought_date", "yyyyMMdd").alias("dateCreated"),
        F.col("office_location").alias("seriesCity"))
    (_rebalance(out).write.mode("errorifexists").partitionBy("reseller_id", "day")
     .format("xml").option("rootTag", "transactions").option("rowTag", "transaction")
     .option("encoding", "UTF-8").save(path))


def read_daily_xml(spark, path: str) -> DataFrame:
    """Read an XML export back: reseller and day from the folders."""
    schema = ("_date string, `_reseller-id` string, transactionId string, productName string, productID string, "
              "qty string, totalAmount string, salesChannel string, "
              "customer struct<firstname: string, lastname: string, email: string>, dateCreated string, "
              "seriesCity string, reseller_id bigint, day date")
    with few_listing_tasks(spark):
        df = (spark.read.schema(schema).format("xml").option("rowTag", "transaction")
              .option("ignoreSurroundingSpaces", "false").load(path))
    return df.select("reseller_id", "day", F.col("transactionId").alias("transaction_id"),
                     F.col("productName").alias("product_name"), F.col("productID").alias("product_id"),
                     F.col("qty").try_cast("int").alias("qty"),
                     F.col("totalAmount").try_cast("decimal(18,2)").alias("total_amount"),
                     F.col("salesChannel").alias("sales_channel"), "customer",
                     F.col("dateCreated").alias("date_created"), F.col("seriesCity").alias("series_city"))
