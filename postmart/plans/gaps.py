"""Reseller sales that never arrived, seen as gaps in each reseller's own numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.operators.quality import neighbours
from postmart.plans import staging

#: How each feed's sale ids begin; a whole number without leading zeros follows.
PREFIXES = {"csv": "TC", "xml": "TX"}


def _numbered(rows: DataFrame, prefix: str, *columns: str) -> DataFrame:
    """Rows whose id is ``prefix`` and a whole number of at most 18 digits, with both parts."""
    return (rows.where(F.col("reseller_id").isNotNull() & F.col("transaction_id").rlike(rf"\A{prefix}(0|[1-9][0-9]{{0,17}})\z"))
            .select("reseller_id", F.lit(prefix).alias("prefix"), F.substring("transaction_id", 3, 18).cast("bigint").alias("number"),
                    *columns))


def landed_numbers(landed: dict[str, DataFrame]) -> DataFrame:
    """The numbered sales of both feeds (``{feed: landed rows}``), each with the date of its latest version."""
    csv, xml = (_numbered(staging.latest_feed_sales(landed[feed]), prefix, "bought_date") for feed, prefix in PREFIXES.items())
    return csv.unionByName(xml)


def missing_sales(landed: DataFrame, offices: DataFrame) -> DataFrame:
    """Unbroken runs of sale numbers that never landed, from 0 to the highest known number of a series.

    ``landed`` comes from :func:`landed_numbers`; ``offices`` names sales known otherwise.
    Returns ``reseller_id``, ``first_id``, ``last_id``, ``sales`` (the run's length) and the
    dates of the sales just before and after it, NULL if there is none.
    """
    series = ["reseller_id", "prefix"]
    known = landed.select(*series, "number")
    for prefix in PREFIXES.values():
        known = known.unionByName(_numbered(offices, prefix))
    beyond = known.groupBy(*series).agg((F.max("number") + 1).alias("number")).withColumn("bought_date", F.lit(None).cast("date"))
    rows = neighbours(landed.unionByName(beyond), series, ["number"], ["number", "bought_date"], "previous")
    first = F.coalesce(F.col("_previous_number") + 1, F.lit(0))
    return rows.where(first < F.col("number")).select(
        "reseller_id", F.concat("prefix", first.cast("string")).alias("first_id"),
        F.concat("prefix", (F.col("number") - 1).cast("string")).alias("last_id"), (F.col("number") - first).alias("sales"),
        F.col("_previous_bought_date").alias("sold_before"), F.col("bought_date").alias("sold_after"))
