"""Warehouse jobs: staging, resolution of the three feeds, loads, the nightly
refresh and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart import schemas
from postmart.jobs._common import landing_tables
from postmart.plans import reports, staging, warehouse
from postmart.plans.tables import TableStore
from postmart.session import new_work_dir
from postmart.sources.feeds import landed_feed_sales

# Load time of the nightly refresh that the report jobs run.
REFRESH_AT = "2024-07-02 00:00:00"


def stage_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products staged against the city lookup: latest matching version per product."""
    lt = landing_tables(spark, tables_dir)
    return staging.stage_products(lt.products, lt.cities)


def stage_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest landed version of each sales channel."""
    return staging.stage_channels(landing_tables(spark, tables_dir).channels)


def stage_resellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest landed version of each reseller."""
    return staging.stage_resellers(landing_tables(spark, tables_dir).resellers)


def _staged(spark: SparkSession, tables_dir: str):
    lt = landing_tables(spark, tables_dir)
    return lt, warehouse.stage(lt)


def conform_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct and reseller customers conformed into one shape with hashed keys."""
    lt, st = _staged(spark, tables_dir)
    return warehouse.conformed_customers(lt, st)


def resolve_direct_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest direct sales resolved into fact rows."""
    lt, st = _staged(spark, tables_dir)
    return staging.resolve_direct_sales(lt.transactions, st.products, st.channels, lt.customers)


def resolve_csv_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest CSV reseller sales resolved into fact rows."""
    lt, st = _staged(spark, tables_dir)
    return staging.resolve_csv_sales(st.csv_landed, st.products, st.channels, st.resellers)


def resolve_xml_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest XML reseller sales resolved into fact rows."""
    lt, st = _staged(spark, tables_dir)
    return staging.resolve_xml_sales(st.xml_landed, st.products, st.channels, st.resellers)


def union_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged sales of all three feeds."""
    lt, st = _staged(spark, tables_dir)
    return warehouse.staged_sales(lt, st)


def unmatched_sales_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest sales dropped by the member joins, by feed and first failing member."""
    lt, st = _staged(spark, tables_dir)
    return staging.unmatched_sales_audit(lt.transactions, lt.customers, st.csv_landed, st.xml_landed,
                                         st.products, st.channels, st.resellers)


def unmatched_sales_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each latest sale dropped by the member joins, with its feed, the first member
    that failed to match and the ids as landed, so member data can be fixed."""
    lt, st = _staged(spark, tables_dir)
    return staging.unmatched_sales(lt.transactions, lt.customers, st.csv_landed, st.xml_landed, st.products,
                                   st.channels, st.resellers)


def load_dim_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geography dimension, loaded from the staged products and written as a warehouse table."""
    lt = landing_tables(spark, tables_dir)
    products = staging.stage_products(lt.products, lt.cities)
    loaded = warehouse.load_dim_geography(spark.createDataFrame([], schemas.DIM_GEOGRAPHY), products, lt.cities)
    return TableStore(spark, new_work_dir(spark, "warehouse")).publish("dim_geography", loaded)


def refresh(spark: SparkSession, tables_dir: str, loaded_at: str = REFRESH_AT,
            store: TableStore | None = None, with_checks: bool = True) -> dict[str, DataFrame]:
    """Run the nightly refresh into a fresh warehouse folder and return its tables
    (the data checks run too unless ``with_checks`` is false)."""
    lt = landing_tables(spark, tables_dir)
    store = store or TableStore(spark, new_work_dir(spark, "warehouse"))
    return warehouse.refresh_warehouse(spark, lt, store, loaded_at,
                                       report=reports.run_quality_report if with_checks else None)


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole nightly job into an empty warehouse; returns the fact table it wrote."""
    return refresh(spark, tables_dir)["fact_sales"]


def units_by_region_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per region and product name over the refreshed warehouse."""
    t = refresh(spark, tables_dir, with_checks=False)
    return reports.units_by_region_product(t["fact_sales"], t["dim_product"], t["dim_geography"])


def top_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: the five best-selling products (by name) of each region, ties kept.
    It is published beside the warehouse tables, where the dashboard reads it."""
    store = TableStore(spark, new_work_dir(spark, "warehouse"))
    t = refresh(spark, tables_dir, store=store, with_checks=False)
    report = reports.top_products_by_region(t["fact_sales"], t["dim_product"], t["dim_geography"])
    return store.publish("reports/top_products_by_region", report)


def region_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, units, revenue and commission per region and month over the refreshed
    warehouse (the dashboard's trend view)."""
    t = refresh(spark, tables_dir, with_checks=False)
    return reports.region_monthly_sales(t["fact_sales"], t["dim_product"], t["dim_geography"])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post-refresh quality report: one row per check."""
    return refresh(spark, tables_dir)["quality_report"]


def amount_is_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose total amount is zero or negative."""
    from postmart.operators.quality import amount_is_positive as check
    fact = refresh(spark, tables_dir, with_checks=False)["fact_sales"]
    return check(fact).select(*schemas.FACT_COLUMNS)


def equal_rowcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales agent, fact rows against the latest landed sales before matching."""
    from postmart.operators.quality import equal_rowcount as check
    lt = landing_tables(spark, tables_dir)
    t = refresh(spark, tables_dir, with_checks=False)
    st = warehouse.Staged(t["staging/products"], t["staging/channels"], t["staging/resellers"],
                          t["staging/csv_sales"], t["staging/xml_sales"], t["staging/direct_sales"],
                          t["staging/customers"], feeds_latest=t["staging/latest_feed_sales"])
    return check(t["fact_sales"], reports.latest_landed_sales_by_agent(lt, st), by="sales_agent_key")


def fewer_rows_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, fact rows must be fewer than all landed direct snapshot rows."""
    from postmart.operators.quality import fewer_rows_than as check
    lt = landing_tables(spark, tables_dir)
    fact = refresh(spark, tables_dir, with_checks=False)["fact_sales"]
    b = lt.transactions.select(F.col("channel_id").alias("channel_key"))
    return check(fact, b, by="channel_key")


def landed_sales(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Landed rows of one reseller feed, stamped with each file's modification time."""
    lt = landing_tables(spark, tables_dir)
    return landed_feed_sales(lt.listing, lt.csv_lines, lt.xml_files, feed)
