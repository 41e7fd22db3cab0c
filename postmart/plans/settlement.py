"""What each reseller is owed each month, corrections to earlier months apart.

A sale is landed again whenever its reseller re-sends it, so what it was worth can
change after a month was settled. Each sale has one version for every month in which
it landed: its last one of that month. What a version adds to the version before it is
due in its month, so the dues of all months add up to the commission as it stands now.
The work grows with the landed rows, not with sales times months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.functions.keys import commission_paid
from postmart.operators.relational import latest_per_key
from postmart.plans import staging


def monthly_versions(landed: DataFrame) -> DataFrame:
    """The last landed version of each reseller sale in every month in which it landed."""
    month = landed.withColumn("month", F.trunc("loaded_timestamp", "month"))
    return latest_per_key(month, ["reseller_id", "transaction_id", "month"], by=["loaded_timestamp", "record_no"])


def commission_statement(feeds: list[DataFrame], products: DataFrame, channels: DataFrame, resellers: DataFrame,
                         lookups_checked: bool = False) -> DataFrame:
    """Per reseller and month: ``sales_amount`` and ``commission_due`` (what the month's landed
    rows changed in both totals) and ``adjustment``, the part of the commission from sales
    that first landed in an earlier month.

    ``feeds`` are the landed rows of each feed. A version without a known product,
    channel or reseller is worth nothing, as is a missing amount or rate. Rows of
    resellers that are not staged are left out.
    """
    by_sale = Window.partitionBy("reseller_id", "transaction_id").orderBy("month")

    def changes(landed: DataFrame) -> DataFrame:
        matched = staging.match_feed_sales(monthly_versions(landed), products, channels, resellers, lookups_checked)
        counts = F.col("_product") & F.col("_channel")
        worth = matched.where("_agent").select(
            "reseller_id", "transaction_id", "month",
            F.coalesce(F.when(counts, F.col("total_amount")), F.lit(0)).alias("amount"),
            F.coalesce(F.when(counts, commission_paid(F.col("total_amount"), F.col("commission_pct"))), F.lit(0)).alias("commission"))
        return worth.select("reseller_id", "month", F.row_number().over(by_sale).alias("version"),
                            *((F.col(c) - F.lag(c, 1, 0).over(by_sale)).alias(c) for c in ("amount", "commission")))

    def total(value) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(18,2)")

    return (reduce(DataFrame.unionByName, map(changes, feeds))
            .groupBy(F.col("reseller_id").cast("bigint").alias("sales_agent_key"), "month")
            .agg(total(F.col("amount")).alias("sales_amount"), total(F.col("commission")).alias("commission_due"),
                 total(F.when(F.col("version") > 1, F.col("commission"))).alias("adjustment")))
