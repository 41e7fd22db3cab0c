"""Dimension and fact loads, and the nightly refresh that chains them.

Each load is a pure function of the current table and a staged batch. The
refresh publishes every table as a new version (write, then switch readers),
in dependency order: geography before products, agents before customers, all
dimensions before the fact. Tables that don't depend on each other are written at
the same time. The fact is kept by month of sale, and a load writes only the months
in which a sale is new or changed. Data checks run after the load and never stop it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart import schemas
from postmart.operators.generators import calendar
from postmart.operators.merge import changed_rows, insert_all, inserted_columns, upsert
from postmart.operators.relational import new_rows
from postmart.plans import staging
from postmart.plans.reports import quality_report
from postmart.plans.tables import TableStore, together
from postmart.sources.feeds import landed_feed_sales

FACT_KEYS = ["transaction_id", "sales_agent_key"]
FACT_TRACKED = [c for c in schemas.FACT_COLUMNS if c not in FACT_KEYS]

# The date dimension covers 1970-01-01 through 2049-12-31.
CALENDAR_START = "1970-01-01"
CALENDAR_DAYS = 29220


def load_dim_geography(current: DataFrame, staged_products: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the lookup cities that some staged product uses and the dimension lacks.
    Existing rows are never updated."""
    used = staged_products.select(F.col("geography_key").alias("id")).distinct()
    rows = cities.join(used, "id", "left_semi").select(
        F.col("id").cast("int").alias("geography_key"), F.col("cityname").alias("city_name"),
        F.col("countryname").alias("country_name"), F.col("regionname").alias("region_name"))
    return current.unionByName(new_rows(rows, current, "geography_key"))


def product_source(staged: DataFrame) -> DataFrame:
    """Staged products in the shape of the product dimension."""
    return staged.select(F.col("product_id").alias("product_key"), F.col("product_id").alias("original_product_id"),
                         F.col("name").alias("product_name"), "geography_key", "price")


def merge_dim_product(current: DataFrame, source: DataFrame, loaded_at: str) -> DataFrame:
    return upsert(current, source, "product_key", ["product_name", "geography_key", "price"], loaded_at)


def load_dim_product(current: DataFrame, staged: DataFrame, loaded_at: str) -> DataFrame:
    """Type-1 upsert by product id, tracking name, geography and price."""
    return merge_dim_product(current, product_source(staged), loaded_at)


def channel_source(staged: DataFrame) -> DataFrame:
    """Staged channels in the shape of the channel dimension."""
    return staged.select(F.col("channel_id").alias("channel_key"), F.col("channel_id").alias("original_channel_id"),
                         "channel_name")


def merge_dim_channel(current: DataFrame, source: DataFrame, loaded_at: str) -> DataFrame:
    return upsert(current, source, "channel_key", ["channel_name"], loaded_at)


def load_dim_channel(current: DataFrame, staged: DataFrame, loaded_at: str) -> DataFrame:
    """Type-1 upsert by channel id, tracking the channel name."""
    return merge_dim_channel(current, channel_source(staged), loaded_at)


def sales_agent_source(staged: DataFrame) -> DataFrame:
    """Staged resellers in the shape of the sales-agent dimension."""
    return staged.select(F.col("reseller_id").cast("bigint").alias("sales_agent_key"),
                         F.col("reseller_id").cast("bigint").alias("original_reseller_id"),
                         "reseller_name", "commission_pct")


def merge_dim_sales_agent(current: DataFrame, source: DataFrame, loaded_at: str) -> DataFrame:
    return upsert(current, source, "sales_agent_key", ["reseller_name", "commission_pct"], loaded_at)


def load_dim_sales_agent(current: DataFrame, staged: DataFrame, loaded_at: str) -> DataFrame:
    """Type-1 upsert by reseller id, tracking name and commission rate (NULL-safe)."""
    return merge_dim_sales_agent(current, sales_agent_source(staged), loaded_at)


def load_dim_customer(current: DataFrame, conformed: DataFrame, loaded_at: str) -> DataFrame:
    """Type-1 upsert by customer key, tracking names and email. The natural id and
    the sales agent are set on insert and never updated."""
    return upsert(current, conformed, "customer_key", ["first_name", "last_name", "email"], loaded_at)


def load_dim_date(current: DataFrame, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Add the calendar days not yet present."""
    cal = calendar(current.sparkSession, start, days)
    if not current.columns:
        return cal
    return current.unionByName(new_rows(cal, current, "date_key"))


def load_fact_sales(current: DataFrame, staged: DataFrame, loaded_at: str) -> DataFrame:
    """Upsert staged sales by (transaction_id, sales_agent_key), tracking the other ten
    columns, so a restaged sale picks up the current price and commission."""
    return upsert(current, staged.select(*schemas.FACT_COLUMNS), FACT_KEYS, FACT_TRACKED, loaded_at)


def load_fact_months(store: TableStore, staged: DataFrame, loaded_at: str, table: str = "fact_sales") -> DataFrame:
    """:func:`load_fact_sales` into the stored fact, which is kept by month of sale.

    Only months that gain, lose or change a sale are written; a sale whose date was
    corrected moves to its new month. If nothing changed, there is no new version.
    In a first load, sales that kept their ``customer_id`` get their customer key, a
    digest as long as the rest of the row, only where they are written.
    """
    month = F.floor(F.col("bought_date_key") / 100)
    derived = {"customer_key": staging.fact_customer_key()} if "customer_id" in staged.columns else {}
    columns = inserted_columns(schemas.FACT_SALES, loaded_at, **derived)
    if not store.exists(table):
        return store.publish_parts(table, staged, month, columns=columns)
    staged = staged.withColumns(derived).select(*schemas.FACT_COLUMNS)
    current = store.read(table, schemas.FACT_SALES)
    changes = store.publish(f"staging/{table}_changes", changed_rows(
        current, store.publish(f"staging/{table}", staged), FACT_KEYS, loaded_at)
        .select("new", F.col("old.bought_date_key").alias("old_day"), F.col("old").isNotNull().alias("known")))
    days = changes.select("new.bought_date_key").union(changes.where("known").select("old_day"))
    months = {row.month or 0 for row in days.select(month.cast("int").alias("month")).distinct().collect()}
    if not months:
        return current
    whole = store.parts(table) is None  # written before the fact was kept by month
    rows = current if whole else store.read_parts(table, months, schemas.FACT_SALES)
    same = [rows[key].eqNullSafe(F.col(f"new.{key}")) for key in FACT_KEYS]
    merged = rows.join(changes, same, "left_anti").unionByName(changes.select("new.*"))
    return store.publish_parts(table, merged, month, None if whole else months)


@dataclass
class LandingTables:
    """The landing tables a refresh reads."""

    transactions: DataFrame
    customers: DataFrame
    products: DataFrame
    channels: DataFrame
    resellers: DataFrame
    cities: DataFrame
    csv_lines: DataFrame
    xml_files: DataFrame
    listing: DataFrame

    @classmethod
    def from_landing(cls, landing) -> "LandingTables":
        return cls(landing.txn_snapshots, landing.customer_snapshots, landing.product_snapshots,
                   landing.channel_snapshots, landing.reseller_snapshots, landing.cities,
                   landing.csv_feed_lines, landing.xml_feed_files, landing.feed_listing)

    def before(self, cutoff: str) -> "LandingTables":
        """The landing as it stood before ``cutoff``: snapshot rows loaded earlier and
        feed files modified earlier (the city lookup is fixed)."""
        at = F.lit(cutoff).cast("timestamp_ntz")

        def early(df):
            return df.where(F.col("loaded_timestamp") < at)

        listing = self.listing.where(F.col("modified_at") < at)
        return LandingTables(early(self.transactions), early(self.customers), early(self.products),
                             early(self.channels), early(self.resellers), self.cities,
                             self.csv_lines.join(listing.select("file_name"), "file_name", "left_semi"),
                             self.xml_files.join(listing.select("file_name"), "file_name", "left_semi"),
                             listing)


@dataclass
class Staged:
    """Staged members and landed feed rows of one refresh, and (when staged once
    for reuse) the latest direct sales, customers and feed sales, with the customers
    that direct sales name but nobody landed."""

    products: DataFrame
    channels: DataFrame
    resellers: DataFrame
    csv_landed: DataFrame
    xml_landed: DataFrame
    direct_latest: DataFrame | None = None
    customers_latest: DataFrame | None = None
    lookups_checked: bool = False
    feeds_latest: DataFrame | None = None
    unknown_customers: DataFrame | None = None


def stage(landing: LandingTables, store: TableStore | None = None, latest: bool = True) -> Staged:
    """Stage members and land both feeds. With a store, each staged table is written
    once and read back, which cuts lineage and lets later joins see its real size. The
    latest sales and customers are then staged too. If ``latest`` is false, only members
    are written, and no sales."""
    frames = {
        "products": staging.stage_products(landing.products, landing.cities),
        "channels": staging.stage_channels(landing.channels),
        "resellers": staging.stage_resellers(landing.resellers),
        "csv_sales": landed_feed_sales(landing.listing, landing.csv_lines, landing.xml_files, "csv"),
        "xml_sales": landed_feed_sales(landing.listing, landing.csv_lines, landing.xml_files, "xml"),
    }
    if store is not None and latest:
        frames["direct_sales"] = staging.latest_direct_sales(landing.transactions)
        frames["customers"] = staging.latest_direct_customers(landing.customers)
    if store is not None:
        names = [name for name in frames if latest or not name.endswith("_sales")]
        frames |= zip(names, together(store.spark, [partial(store.publish, f"staging/{name}", frames[name]) for name in names]))
    staged = Staged(frames["products"], frames["channels"], frames["resellers"], frames["csv_sales"],
                    frames["xml_sales"], frames.get("direct_sales"), frames.get("customers"))
    if store is not None:
        staged.lookups_checked = staging.lookups_are_small(staged.products, staged.channels, staged.resellers)
    if store is not None and latest:
        staged.feeds_latest, staged.unknown_customers = together(store.spark, [
            partial(store.publish, "staging/latest_feed_sales", staging.latest_of_feeds(staged.csv_landed, staged.xml_landed)),
            partial(store.publish, "staging/unknown_customers",
                    staging.unknown_customers(staged.direct_latest, staged.customers_latest))])
    return staged


def staged_sales(landing: LandingTables, st: Staged, keep_landing_time: bool = False,
                 keep_customer_id: bool = False) -> DataFrame:
    """union_sales of the three resolved feeds."""
    if st.direct_latest is not None and st.customers_latest is not None:
        direct = staging.resolve_direct_sales(st.direct_latest, st.products, st.channels, st.customers_latest,
                                              keep_landing_time, latest_inputs=True,
                                              lookups_checked=st.lookups_checked, unknown=st.unknown_customers,
                                              keep_customer_id=keep_customer_id)
    else:
        direct = staging.resolve_direct_sales(landing.transactions, st.products, st.channels, landing.customers,
                                              keep_landing_time, keep_customer_id=keep_customer_id)
    if st.feeds_latest is not None:
        return staging.union_sales(direct, staging.resolve_feed_sales(
            st.feeds_latest, st.products, st.channels, st.resellers, keep_landing_time, st.lookups_checked,
            latest_inputs=True, keep_customer_id=keep_customer_id))
    feeds = [staging.resolve_feed_sales(landed, st.products, st.channels, st.resellers, keep_landing_time,
                                        st.lookups_checked, keep_customer_id=keep_customer_id)
             for landed in (st.csv_landed, st.xml_landed)]
    return staging.union_sales(direct, *feeds)


def conformed_customers(landing: LandingTables, st: Staged) -> DataFrame:
    if st.customers_latest is not None and st.feeds_latest is not None:
        return staging.conform_customers(st.customers_latest, st.feeds_latest.where("newest"), st.resellers,
                                         st.lookups_checked, latest_inputs=True)
    return staging.conform_customers(landing.customers, st.csv_landed.unionByName(st.xml_landed), st.resellers,
                                     st.lookups_checked)


DIMENSIONS = {
    "dim_geography": schemas.DIM_GEOGRAPHY,
    "dim_product": schemas.DIM_PRODUCT,
    "dim_channel": schemas.DIM_CHANNEL,
    "dim_sales_agent": schemas.DIM_SALES_AGENT,
    "dim_customer": schemas.DIM_CUSTOMER,
}


def _load(store: TableStore, name: str, schema, loaded_at: str, source: DataFrame, merge) -> DataFrame:
    """Publish the next version of ``name``: a merge into the current version, or,
    when the table has no version yet, every source row stamped as inserted. A merge
    reads its source several times, so that is written first."""
    if store.exists(name):
        source = store.publish(f"staging/{name}", source)
        return store.publish(name, merge(store.read(name, schema), source, loaded_at))
    return store.publish(name, insert_all(source, schema, loaded_at))


def refresh_warehouse(spark: SparkSession, landing: LandingTables, store: TableStore, loaded_at: str,
                      report=None) -> dict[str, DataFrame]:
    """The nightly job: stage, load the six dimensions and the fact in dependency
    order, then audit unmatched sales and run the data checks.

    Every table is published as a new version only after it is written
    completely. ``report`` (landing, staged, tables) -> {name: violations} runs
    the data checks; their violating rows are written beside the tables, the
    report is built from them, and a failing check never stops the load.
    Returns the published tables.
    """
    st = stage(landing, store)
    out: dict[str, DataFrame] = {}

    def products():
        current = (store.read("dim_geography", schemas.DIM_GEOGRAPHY) if store.exists("dim_geography")
                   else spark.createDataFrame([], schemas.DIM_GEOGRAPHY))
        out["dim_geography"] = store.publish("dim_geography", load_dim_geography(current, st.products, landing.cities))
        out["dim_product"] = _load(store, "dim_product", schemas.DIM_PRODUCT, loaded_at,
                                   product_source(st.products), merge_dim_product)

    def channels():
        out["dim_channel"] = _load(store, "dim_channel", schemas.DIM_CHANNEL, loaded_at,
                                   channel_source(st.channels), merge_dim_channel)

    def customers():
        out["dim_sales_agent"] = _load(store, "dim_sales_agent", schemas.DIM_SALES_AGENT, loaded_at,
                                       sales_agent_source(st.resellers), merge_dim_sales_agent)
        out["dim_customer"] = _load(store, "dim_customer", schemas.DIM_CUSTOMER, loaded_at,
                                    conformed_customers(landing, st), load_dim_customer)

    def dates():
        days = load_dim_date(store.read("dim_date")) if store.exists("dim_date") else calendar(spark, CALENDAR_START, CALENDAR_DAYS)
        out["dim_date"] = store.publish("dim_date", days)

    together(spark, [customers, products, channels, dates])
    out["fact_sales"] = load_fact_months(store, staged_sales(landing, st, keep_customer_id=True), loaded_at)
    try:
        out["unmatched_sales"] = store.publish("audit/unmatched_sales", staging.unmatched_sales_audit(
            st.direct_latest, st.customers_latest, st.csv_landed, st.xml_landed, st.products, st.channels,
            st.resellers, latest_inputs=True, lookups_checked=st.lookups_checked, feeds_latest=st.feeds_latest,
            unknown=st.unknown_customers))
    except Exception as exc:  # the audit reports on the load, so it must not stop it
        out["audit_error"] = spark.createDataFrame([(type(exc).__name__, str(exc))], "error string, message string")
    for name in ("products", "channels", "resellers", "csv_sales", "xml_sales", "direct_sales", "customers",
                 "latest_feed_sales", "unknown_customers"):
        out[f"staging/{name}"] = store.read(f"staging/{name}")
    if report is not None:
        try:
            found = report(landing, st, out)
            stored = dict(zip(found, together(spark, (partial(store.publish, f"audit/violations/{name}", df)
                                                      for name, df in found.items()))))
            out.update({f"violations/{k}": v for k, v in stored.items()})
            out["quality_report"] = store.publish("audit/quality_report", quality_report(stored))
        except Exception as exc:  # a failing check must never undo or stop the load
            out["report_error"] = spark.createDataFrame([(type(exc).__name__, str(exc))],
                                                        "error string, message string")
    return out
