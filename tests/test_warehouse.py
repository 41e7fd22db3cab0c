"""Staging, loads, the refresh and the fact stream on a small landing built here.

All names, ids, e-mails and amounts below are made up for the tests."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from postmart import schemas
from postmart.plans import incremental, reports, staging, warehouse
from postmart.plans.tables import TableStore
from postmart.streaming import facts
from tests.conftest import rows

TS = dt.datetime
D = Decimal
T0 = TS(2023, 1, 2, 2)
T1 = TS(2023, 2, 2, 2)


def header():
    return schemas.CSV_HEADER


@pytest.fixture(scope="module")
def landing(spark):
    cities = spark.createDataFrame([(1, "Perth", "Aus", "South"), (2, "Oslo", "Nor", "North"),
                                    (3, "Lima ", "Per", "West")], schemas.CITIES)
    products = spark.createDataFrame([
        ("PA1", "Kraft Pier Perth", "Perth", D("2.00"), T0),
        ("PA2", "Kraft Pier Perth", "Perth", D("3.00"), T0),      # same name as PA1 (D4)
        ("PA3", "Foil Oslo", "Oslo", D("1.00"), T0),
        ("PA3", "Foil Oslo", "Atlantis", D("9.00"), T1),         # newest version, unknown city (D11)
        ("PA4", "Foil Oslo B", "Oslo", D("1.50"), T0),
        ("PA5", "Matte Lima", "Lima", D("1.50"), T0),            # city without trailing blank: no match
        ("PA6", "Sepia Oslo", "Oslo", D("4.00"), T0),
        ("PA7", "Glossy Oslo", "Oslo", D("4.00"), T0),
    ], schemas.PRODUCT_SNAPSHOTS)
    channels = spark.createDataFrame([("CH1", "in-store", T0), ("CH2", "web", T0), ("CH3", "mobile app", T0),
                                      ("CH2", "web", T0)], schemas.CHANNEL_SNAPSHOTS)
    resellers = spark.createDataFrame([(1001, "R1", D("0.1000"), T0), (1003, "R3", D("0.1400"), T0),
                                       (1003, "R3 ", D("0.1500"), T1)], schemas.RESELLER_SNAPSHOTS)
    customers = spark.createDataFrame([
        ("A1", "Ann", "Lee", None, T0), ("A1", "Ann", "Lee", "ann@x.test", T1),   # D5, D7
        ("A2", "Bo", "Ek", "bo@x.test", T0),
    ], schemas.CUSTOMER_SNAPSHOTS)
    txns = spark.createDataFrame([
        (1, "A1", "PA1", D("4.00"), 2, "CH1", dt.date(2023, 1, 1), T0),
        (1, "A1", "PA1", D("4.00"), 2, "CH1", dt.date(2023, 1, 1), T1),          # re-landed (D1)
        (1, "A1", "PA1", D("4.00"), 2, "CH1", dt.date(2023, 1, 1), T1),          # replayed row
        (2, "A2", "PA6", D("8.00"), 2, "CH2", dt.date(2023, 1, 1), T0),
        (2, "A2", "PA6", D("12.00"), 3, "CH2", dt.date(2023, 1, 1), T1),         # later version wins
        (3, "A9", "PA1", D("2.00"), 1, "CH1", dt.date(2023, 1, 1), T0),          # unknown customer
        (4, "A2", "PA7", D("4.00"), 1, "CH4", dt.date(2023, 1, 1), T0),          # unknown channel
        (5, "A2", "PA0", D("4.00"), 1, "CH1", dt.date(2023, 1, 1), T0),          # unknown product
        (6, None, "PA7", D("8.00"), 2, "CH1", dt.date(2023, 1, 1), None),        # NULL customer and time
        (7, "A2", "PA3", D("0.00"), 1, "CH3", dt.date(2023, 1, 1), T0),          # zero amount
    ], schemas.TXN_SNAPSHOTS)
    f1, f2, f3 = "DailySales_20230101_1003.csv", "DailySales_20230201_1003.csv", "DailySales_20230101_1001.csv"

    def ln(f, n, tid, pname, pid, qty, amt, chan, d="2023-01-01", email="c@x.test"):
        return (f, n, tid, pname, pid, qty, amt, chan, "Cy", "Do", email, "Perth", d)

    csv_lines = spark.createDataFrame([
        ln(f1, 2, "TC0", "Kraft Pier Perth", "PA2", "2", "6.0", "CHweb"),
        ln(f1, 3, "TC1", "Kraft Pier Perth", "", "1", "0.25", "web"),            # by name -> PA1 (D4)
        ln(f1, 4, "TC2", "Foil Oslo", "PA3", "1", "1.0", "CHfax"),               # unknown channel (D3)
        ln(f2, 2, "TC0", "Kraft Pier Perth", "PA2", "5", "15.0", "CHweb", "2023-01-01 09:00:00"),   # re-sent
        ln(f3, 2, "TC0", "Sepia Oslo", "PA6", "1", "4.0", "CHmobile app"),        # TC0 of another reseller (D2)
    ], schemas.CSV_FEED_LINES)
    xml = spark.createDataFrame([("rawDailySales_20230101_1002.xml", """<transactions>
<transaction date="20230101" reseller-id="1002"><transactionId>TX0</transactionId><productName>Foil Oslo</productName>
<productID>PA4</productID><qty>1</qty><totalAmount>1.5</totalAmount><salesChannel>CHin-store</salesChannel>
<dateCreated>20230101</dateCreated><seriesCity>Oslo</seriesCity></transaction></transactions>""")],
                                schemas.XML_FEED_FILES)
    listing = spark.createDataFrame([
        (f"csv/{f1}", f1, "csv", 100, TS(2023, 1, 2, 1)), (f"csv/{f2}", f2, "csv", 100, TS(2023, 1, 3, 1)),
        (f"csv/{f3}", f3, "csv", 100, TS(2023, 1, 2, 1)),
        ("xml/rawDailySales_20230101_1002.xml", "rawDailySales_20230101_1002.xml", "xml", 100, TS(2023, 1, 2, 1)),
    ], schemas.FEED_LISTING)
    return warehouse.LandingTables(txns, customers, products, channels, resellers, cities, csv_lines, xml, listing)


def test_stage_products_and_members(spark, landing):
    got = rows(staging.stage_products(landing.products, landing.cities).select("product_id", "price",
                                                                               "geography_key"))
    assert got == [("PA1", D("2.00"), 1), ("PA2", D("3.00"), 1), ("PA3", D("1.00"), 2), ("PA4", D("1.50"), 2),
                   ("PA6", D("4.00"), 2), ("PA7", D("4.00"), 2)]
    assert staging.stage_channels(landing.channels).count() == 3
    assert rows(staging.stage_resellers(landing.resellers).select("reseller_id", "reseller_name")) == [
        (1001, "R1"), (1003, "R3 ")]


def test_resolved_sales(spark, landing):
    st = warehouse.stage(landing)
    direct = {r.transaction_id: r for r in staging.resolve_direct_sales(
        landing.transactions, st.products, st.channels, landing.customers).collect()}
    assert set(direct) == {"1", "2", "7"}                      # 3, 4, 5 and 6 are unmatched
    assert direct["2"].total_amount == D("12.00") and direct["2"].qty == 3 and direct["2"].price == D("4.00")
    assert direct["1"].customer_key == "018b06277e2653d9bf0408f534ce051f"
    assert direct["1"].sales_agent_key == -1 and direct["1"].commission_pct is None
    csv = {(r.transaction_id, r.sales_agent_key): r for r in staging.resolve_feed_sales(
        st.csv_landed, st.products, st.channels, st.resellers).collect()}
    assert set(csv) == {("TC0", 1003), ("TC1", 1003), ("TC0", 1001)}   # TC0 of two resellers (D2)
    assert csv[("TC0", 1003)].qty == 5                          # the re-sent version
    assert csv[("TC1", 1003)].product_key == "PA1"              # matched by name, smallest number
    assert csv[("TC1", 1003)].channel_key == "CH2"              # bare 'web'
    assert csv[("TC1", 1003)].commission_paid == D("0.04")      # 0.25 x 0.15 = 0.0375 -> 0.04
    xml = staging.resolve_feed_sales(st.xml_landed, st.products, st.channels, st.resellers)
    assert xml.count() == 0                                     # reseller 1002 is not staged
    audit = rows(staging.unmatched_sales_audit(landing.transactions, landing.customers, st.csv_landed,
                                               st.xml_landed, st.products, st.channels, st.resellers))
    assert audit == [("csv", "channel", 1), ("direct", "channel", 1), ("direct", "customer", 2),
                     ("direct", "product", 1), ("xml", "agent", 1)]


def test_conformed_customers(spark, landing):
    st = warehouse.stage(landing)
    got = {r.original_customer_id: r for r in warehouse.conformed_customers(landing, st).collect()}
    assert got["A1"].email == "ann@x.test" and got["A1"].sales_agent_key == -1
    assert got["1003-TC0"].sales_agent_key == 1003 and got["1001-TC0"].sales_agent_key == 1001
    assert got["1002-TX0"].sales_agent_key == -1                # reseller 1002 is not staged
    assert got["1002-TX0"].email is None and len(got) == 7


def test_refresh_then_rerun_changes_nothing(spark, landing):
    store = TableStore(spark, tempfile.mkdtemp(prefix="postmart-wh-"))
    out = warehouse.refresh_warehouse(spark, landing, store, "2024-07-02 00:00:00",
                                      report=reports.run_quality_report)
    fact = rows(out["fact_sales"])
    assert len(fact) == 6
    assert out["fact_sales"].groupBy("transaction_id", "sales_agent_key").count().where("count > 1").count() == 0
    assert out["dim_date"].count() == 29220 and out["dim_geography"].count() == 2
    report = {r.check_name: (r.failures, r.status) for r in out["quality_report"].collect()}
    assert report["amount_is_positive"] == (1, "error") and report["fact_key_unique"] == (0, "pass")
    again = warehouse.refresh_warehouse(spark, landing, store, "2024-07-03 00:00:00")
    assert rows(again["fact_sales"]) == fact
    assert rows(again["dim_customer"]) == rows(out["dim_customer"])


def test_top_products_keeps_ties(spark):
    fact = spark.createDataFrame([(f"P{i}", u) for i, u in enumerate([9, 8, 7, 6, 5, 5, 1])],
                                 "product_key string, qty int")
    products = spark.createDataFrame([(f"P{i}", f"name{i}", 1) for i in range(7)],
                                     "product_key string, product_name string, geography_key int")
    geo = spark.createDataFrame([(1, "R")], "geography_key int, region_name string")
    top = reports.top_products_by_region(fact, products, geo)
    assert top.count() == 6
    shared = spark.createDataFrame([("P1", "same", 1), ("P2", "same", 1)],
                                   "product_key string, product_name string, geography_key int")
    units = rows(reports.units_by_region_product(fact.where("product_key in ('P1','P2')"), shared, geo))
    assert units == [("R", "same", 15)]


def test_incremental_runs(spark, landing):
    st = warehouse.stage(landing)
    path = tempfile.mkdtemp(prefix="postmart-inc-") + "/t"
    first = incremental.append_incremental(spark, path, landing, st)
    n = first.count()
    assert n == 6                                              # 3 direct + 3 csv
    second = incremental.append_incremental(spark, path, landing, st)
    assert second.count() == n                                 # nothing new lands twice


def test_stream_fold_matches_refresh(spark, landing):
    root = tempfile.mkdtemp(prefix="postmart-fold-")
    store = TableStore(spark, f"{root}/wh")
    st = warehouse.stage(landing, store)
    paths = {}
    for feed, df, schema in (("direct", landing.transactions, schemas.TXN_SNAPSHOTS),
                             ("csv", st.csv_landed, schemas.FEED_SALE), ("xml", st.xml_landed, schemas.FEED_SALE)):
        path = f"{root}/landed/{feed}"
        df.withColumn("load_date", F.to_date("loaded_timestamp")).write.partitionBy("load_date").parquet(path)
        paths[feed] = (path, schema)
    ctx = facts.FoldContext(store, st, landing.customers)
    fact = facts.stream_fact_sales(spark, ctx, paths, f"{root}/ck", max_files_per_trigger=1)
    expected = warehouse.staged_sales(landing, warehouse.stage(landing))
    assert rows(fact.drop("loaded_timestamp")) == rows(expected)
    assert rows(facts.stream_fact_sales(spark, ctx, paths, f"{root}/ck", max_files_per_trigger=1)) == rows(fact)
    # A lost checkpoint streams every batch again, under new names; nothing but load times changes.
    again = facts.stream_fact_sales(spark, ctx, paths, f"{root}/new-ck", max_files_per_trigger=1)
    assert rows(again.drop("loaded_timestamp")) == rows(expected)
    conformed = warehouse.conformed_customers(landing, st)
    bought = facts.read_dim_customer(ctx)
    assert rows(bought.select(*conformed.columns)) == rows(conformed.join(bought, "customer_key", "left_semi"))
    assert expected.join(bought, "customer_key", "left_anti").count() == 0


def test_batches_in_any_order_replayed_and_compacted_give_the_refreshed_fact(spark, tiny, monkeypatch):
    from postmart.jobs._common import landing_tables

    monkeypatch.setattr(facts, "COMPACT_AFTER", 2)
    landing = landing_tables(spark, tiny)
    store = TableStore(spark, tempfile.mkdtemp(prefix="postmart-fold-"))
    st = warehouse.stage(landing, store)
    ctx = facts.FoldContext(store, st, landing.customers)
    part = F.pmod(F.xxhash64("transaction_id", "loaded_timestamp"), F.lit(3))
    for number in (2, 0, 1, 0):                                # not in landing order, and one replayed
        facts.fold_batch(ctx, "direct", landing.transactions.where(part == number), f"b{number}")
    facts.fold_batch(ctx, "csv", st.csv_landed, "b0")
    log = ctx.fact_changes("direct")
    assert len(store.tables("stream/fact_sales/direct/batches")) == 3 and log.waiting() == ["b1"]
    expected = warehouse.staged_sales(landing, st).where("transaction_id not like 'TX%'")
    assert rows(facts.read_fact_sales(ctx).drop("loaded_timestamp")) == rows(expected)
    log.compact()
    assert log.waiting() == [] and rows(facts.read_fact_sales(ctx).drop("loaded_timestamp")) == rows(expected)


def test_an_interrupted_write_is_never_read(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="postmart-store-"))
    store.publish("t", spark.range(3))
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store.path('t')}/v000002")
    assert store.read("t").count() == 3 and store.publish("t", spark.range(5)).count() == 5 == store.read("t").count()


def test_resolved_plus_dropped_equals_latest(spark, small):
    from postmart.jobs._common import landing_tables
    lt = landing_tables(spark, small)
    st = warehouse.stage(lt)
    audit = {(r.feed, r.reason): r.sales for r in staging.unmatched_sales_audit(
        lt.transactions, lt.customers, st.csv_landed, st.xml_landed, st.products, st.channels,
        st.resellers).collect()}
    resolved = {
        "direct": staging.resolve_direct_sales(lt.transactions, st.products, st.channels, lt.customers).count(),
        "csv": staging.resolve_csv_sales(st.csv_landed, st.products, st.channels, st.resellers).count(),
        "xml": staging.resolve_xml_sales(st.xml_landed, st.products, st.channels, st.resellers).count(),
    }
    latest = {"direct": staging.latest_direct_sales(lt.transactions).count(),
              "csv": staging.latest_feed_sales(st.csv_landed).count(),
              "xml": staging.latest_feed_sales(st.xml_landed).count()}
    for feed in ("direct", "csv", "xml"):
        dropped = sum(n for (f, _), n in audit.items() if f == feed)
        assert resolved[feed] + dropped == latest[feed], feed


def test_existing_empty_incremental_target_loads_everything(spark, landing):
    st = warehouse.stage(landing)
    path = tempfile.mkdtemp(prefix="postmart-inc-") + "/t"
    spark.createDataFrame([], incremental.INCREMENTAL_SALES).write.parquet(path)
    assert incremental.read_target(spark, path).count() == 0
    out = incremental.append_incremental(spark, path, landing, st)
    assert out.count() == 6


def test_region_monthly_sales_against_python(spark):
    fact = spark.createDataFrame([
        ("P1", 20230105, 2, D("4.00"), None), ("P1", 20230131, 1, D("2.00"), D("0.20")),
        ("P2", 20230201, 3, D("9.00"), D("0.90")), ("P3", 20230201, 5, D("1.00"), None),
    ], "product_key string, bought_date_key int, qty int, total_amount decimal(18,2), commission_paid decimal(18,2)")
    products = spark.createDataFrame([("P1", 1), ("P2", 2), ("P3", 1)], "product_key string, geography_key int")
    geo = spark.createDataFrame([(1, "North"), (2, "South")], "geography_key int, region_name string")
    got = rows(reports.region_monthly_sales(fact, products, geo))
    assert got == [("North", 202301, 2, 3, D("6.00"), D("0.20")), ("North", 202302, 1, 5, D("1.00"), None),
                   ("South", 202302, 1, 3, D("9.00"), D("0.90"))]


def test_unmatched_detail_rows(spark, landing):
    st = warehouse.stage(landing)
    detail = staging.unmatched_sales(landing.transactions, landing.customers, st.csv_landed, st.xml_landed,
                                     st.products, st.channels, st.resellers)
    got = rows(detail.select("feed", "transaction_id", "sales_agent_key", "reason", "product_id", "channel"))
    assert got == [("csv", "TC2", 1003, "channel", "PA3", "CHfax"), ("direct", "3", -1, "customer", "PA1", "CH1"),
                   ("direct", "4", -1, "channel", "PA7", "CH4"), ("direct", "5", -1, "product", "PA0", "CH1"),
                   ("direct", "6", -1, "customer", "PA7", "CH1"), ("xml", "TX0", 1002, "agent", "PA4", "CHin-store")]
