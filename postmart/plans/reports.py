"""Reports over the star schema: units by region and product, the top products
of each region, and the post-load quality report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postmart.operators import quality
from postmart.operators.relational import broadcast_if_small
from postmart.plans import staging

# Dimensions joined to the fact in reports are bounded by the product catalogue and the city list.
DIM_MAX_ROWS = 1_000_000


def units_by_region_product(fact: DataFrame, products: DataFrame, geography: DataFrame) -> DataFrame:
    """Units per (region_name, product_name), reaching the region through the sale's
    product and that product's geography. Products sharing a name are summed together.

    The fact is first reduced to units per product (a partial aggregate, so hot
    products are combined map-side), then joined to the two small dimensions.
    """
    per_product = fact.groupBy("product_key").agg(F.sum("qty").alias("units"))
    prod = broadcast_if_small(products.select("product_key", "product_name", "geography_key"), DIM_MAX_ROWS)
    geo = broadcast_if_small(geography.select("geography_key", "region_name"), DIM_MAX_ROWS)
    return (per_product.join(prod, "product_key").join(geo, "geography_key")
            .groupBy("region_name", "product_name").agg(F.sum("units").cast("bigint").alias("units")))


def top_products_by_region(fact: DataFrame, products: DataFrame, geography: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products by units in each region, ties kept (ranks 1, 2, 2, 4), so a
    region can return more than ``k`` rows. Columns: region_name, product_name, units."""
    units = units_by_region_product(fact, products, geography)
    w = Window.partitionBy("region_name").orderBy(F.col("units").desc())
    return (units.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k)
            .select("region_name", "product_name", "units"))


def region_monthly_sales(fact: DataFrame, products: DataFrame, geography: DataFrame) -> DataFrame:
    """Units, revenue and commission per region and month of sale (``yyyyMM``),
    the region reached through each sale's product. The fact is first reduced
    per (product, month) map-side, then joined to the two small dimensions."""
    month = (F.col("bought_date_key") / 100).cast("int")
    per_product = fact.groupBy("product_key", month.alias("month")).agg(
        F.sum("qty").alias("units"), F.sum("total_amount").alias("revenue"),
        F.sum("commission_paid").alias("commission"), F.count(F.lit(1)).alias("sales"))
    prod = broadcast_if_small(products.select("product_key", "geography_key"), DIM_MAX_ROWS)
    geo = broadcast_if_small(geography.select("geography_key", "region_name"), DIM_MAX_ROWS)
    return (per_product.join(prod, "product_key").join(geo, "geography_key")
            .groupBy("region_name", "month")
            .agg(F.sum("sales").cast("bigint").alias("sales"), F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
                 F.sum("commission").cast("decimal(18,2)").alias("commission")))


# Checks whose failure is a warning rather than an error.
WARNING_CHECKS = ("customer_email_not_null", "reseller_recency")


def warehouse_checks(landing, staged, tables: dict, now: str = "2024-07-01 00:00:00",
                     recency_days: int = 7, email_share: float = 0.99) -> dict[str, DataFrame]:
    """The violations of each warehouse check, keyed by check name.

    ``landing`` holds the landing tables, ``staged`` the staged members and
    landed feed rows, ``tables`` the published warehouse tables.
    """
    fact = tables["fact_sales"]
    customers = tables["dim_customer"]
    landed_by_agent = latest_landed_sales_by_agent(landing, staged)
    feeds = staged.csv_landed.unionByName(staged.xml_landed)
    return {
        "amount_is_positive": quality.amount_is_positive(fact),
        "fact_key_unique": quality.unique_combination(fact, ["transaction_id", "sales_agent_key"]),
        "customer_email_not_null": quality.not_null_proportion(customers, "email", email_share),
        "landed_customer_exists": quality.relationships_where(
            landing.transactions, "customer_id", landing.customers, "customer_id"),
        "reseller_recency": quality.recency(feeds.withColumn("bought_at", F.col("bought_date").cast("timestamp_ntz")),
                                            "bought_at", "day", recency_days, now, by="reseller_id"),
        "fact_matches_landing": quality.equal_rowcount(fact, landed_by_agent, by="sales_agent_key"),
    }


def quality_report(violations: dict[str, DataFrame]) -> DataFrame:
    """The warehouse report: one row per check with ``failures`` and ``status``
    ('pass', else 'warn' for the e-mail share and reseller recency checks and
    'error' for the others)."""
    checks = [quality.Check(name, df, severity="warn" if name in WARNING_CHECKS else "error")
              for name, df in violations.items()]
    return quality.quality_report(checks)


def run_quality_report(landing, staged, tables) -> dict[str, DataFrame]:
    """The violations of every warehouse check after a refresh, keyed by check name;
    :func:`quality_report` turns them into the report."""
    return warehouse_checks(landing, staged, tables)


def latest_landed_sales_by_agent(landing, staged) -> DataFrame:
    """The latest sales of the three feeds before matching, with their sales_agent_key
    (-1 for direct sales, the reseller otherwise)."""
    latest = getattr(staged, "direct_latest", None)
    latest = latest if latest is not None else staging.latest_direct_sales(landing.transactions)
    direct = latest.select(
        F.lit(staging.DIRECT_AGENT).cast("bigint").alias("sales_agent_key"))
    feeds_latest = getattr(staged, "feeds_latest", None)
    feeds = [x.select(F.col("reseller_id").alias("sales_agent_key")) for x in (
        [feeds_latest] if feeds_latest is not None
        else [staging.latest_feed_sales(landed) for landed in (staged.csv_landed, staged.xml_landed)])]
    return reduce(lambda a, b: a.unionByName(b), [direct, *feeds])
