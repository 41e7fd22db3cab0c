"""Analysis jobs over the resolved sales and the refreshed warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmart.jobs import warehouse as jobs
from postmart.jobs._common import landing, landing_tables
from postmart.plans import analysis, gaps, history, persons, settlement, warehouse
from postmart.plans.tables import TableStore
from postmart.session import new_work_dir


def product_distance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from the office that took each reseller sale to the city of the product sold."""
    landed = landing(spark, tables_dir)
    sales = jobs.resolve_csv_sales(spark, tables_dir).unionByName(jobs.resolve_xml_sales(spark, tables_dir))
    return analysis.product_distances(sales, landed.sale_offices, landed.cities, landed.city_coordinates)


def audit_sale_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose amount is not quantity times the product's price on the day of sale."""
    return analysis.wrong_prices(jobs.union_sales(spark, tables_dir), landing(spark, tables_dir).product_snapshots)


def dashboard_sales_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sales joined to every dimension, published as the one wide table that dashboard charts read."""
    store = TableStore(spark, new_work_dir(spark, "warehouse"))
    tables = jobs.refresh(spark, tables_dir, store=store, with_checks=False)
    return store.publish("reports/dashboard_sales", analysis.dashboard_sales(tables))


def flag_sales_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a region sold unusually many or few units, compared with its four weeks before."""
    t = jobs.refresh(spark, tables_dir, with_checks=False)
    return analysis.unusual_days(t["fact_sales"], t["dim_product"], t["dim_geography"])


def settle_reseller_commission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly commission statement of every reseller, corrections to sales of earlier months apart."""
    st = warehouse.stage(landing_tables(spark, tables_dir))
    return settlement.commission_statement([st.csv_landed, st.xml_landed], st.products, st.channels, st.resellers)


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each person bought, over all customer records that are the same person."""
    t = jobs.refresh(spark, tables_dir, with_checks=False)
    return persons.profiles(t["dim_customer"], t["fact_sales"])


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the persons who first bought in each month buy again in every later month, and for how much."""
    t = jobs.refresh(spark, tables_dir, with_checks=False)
    return persons.retention(t["dim_customer"], t["fact_sales"])


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of postcards that the same people buy, and how much more often than chance."""
    t = jobs.refresh(spark, tables_dir, with_checks=False)
    return persons.bought_together(t["dim_customer"], t["fact_sales"], t["dim_product"])


def missing_reseller_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in each reseller's own numbering: sales to request again."""
    landed = gaps.landed_numbers({feed: jobs.landed_sales(spark, tables_dir, feed) for feed in gaps.PREFIXES})
    store = TableStore(spark, new_work_dir(spark, "gaps"))  # the feeds are parsed once, though their numbers are read often
    return gaps.missing_sales(store.publish("landed_numbers", landed), landing(spark, tables_dir).sale_offices)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name and e-mail that a direct customer has had, with the period in which it held."""
    return history.extend_customer_history(TableStore(spark, new_work_dir(spark, "warehouse")),
                                           landing(spark, tables_dir).customer_snapshots)
