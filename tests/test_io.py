"""Exports, JDBC, catalog publishing and pattern scans, round-tripped through
fresh folders. Names and amounts are made up for the tests."""

import datetime as dt
import re
import tempfile
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from postmart import schemas
from postmart.sources import catalog, export
from postmart.sources.feeds import FEED_SALE_COLUMNS
from postmart.sources.landing import append_snapshot
from tests.conftest import rows

D = Decimal
DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def sales(spark):
    data = []
    for reseller in (1003, 1004):
        for day in range(1, 4):
            for i in range(day * 3):
                data.append((f"f{reseller}", i + 1, reseller, f"TC{i}", 'Pier, "Gulls" Zoë &', "PA1" if i else "",
                             i % 4 + 1, D("2.50"), "CHweb", "Zoë", "Ng ", "" if i == 2 else "z@x.test", "Perth ",
                             dt.date(2023, 1, day), dt.datetime(2023, 1, day + 1)))
    return spark.createDataFrame(data, schemas.FEED_SALE).select(*FEED_SALE_COLUMNS)


def check_numbering(df, prefix):
    per = {}
    for r in df.select("reseller_id", "day", "transaction_id").collect():
        per.setdefault(r.reseller_id, []).append((r.day, int(re.fullmatch(prefix + r"(\d+)", r.transaction_id)[1])))
    for items in per.values():
        numbers = sorted(n for _, n in items)
        assert numbers == list(range(len(items)))
        by_day = {}
        for day, n in items:
            by_day.setdefault(day, []).append(n)
        days = sorted(by_day)
        for a, b in zip(days, days[1:]):
            assert max(by_day[a]) < min(by_day[b])


def test_export_daily_csv_round_trip(spark):
    src = sales(spark)
    path = tempfile.mkdtemp(prefix="postmart-export-") + "/csv"
    export.export_daily_csv(src, path)
    back = export.read_daily_csv(spark, path)
    assert back.count() == src.count()
    check_numbering(back, "TC")
    fields = ["reseller_id", "day", "product_name", "product_id", "quantity", "total_amount", "sales_channel",
              "customer_first_name", "customer_last_name", "customer_email", "series_city", "created_date"]
    expected = src.select("reseller_id", F.col("bought_date").alias("day"), "product_name", "product_id",
                          F.col("qty").alias("quantity"), "total_amount", "sales_channel", "customer_first_name",
                          "customer_last_name", "customer_email", F.col("office_location").alias("series_city"),
                          F.date_format("bought_date", "yyyy-MM-dd").alias("created_date"))
    assert rows(back.select(*fields)) == rows(expected)


def test_export_daily_xml_round_trip(spark):
    src = sales(spark)
    path = tempfile.mkdtemp(prefix="postmart-export-") + "/xml"
    export.export_daily_xml(src, path)
    back = export.read_daily_xml(spark, path)
    assert back.count() == src.count()
    check_numbering(back, "TX")
    r = back.where("product_id = 'PA1'").first()
    assert r.product_name == 'Pier, "Gulls" Zoë &' and r.series_city == "Perth " and r.customer.lastname == "Ng "
    assert r.date_created == r.day.strftime("%Y%m%d")


def test_append_snapshot_keeps_earlier_loads(spark):
    path = tempfile.mkdtemp(prefix="postmart-snap-") + "/t"
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    append_snapshot(df, path, "2024-07-01 02:00:00")
    out = append_snapshot(df, path, "2024-07-02 02:00:00")
    assert rows(out.select("id", "loaded_timestamp")) == [(1, dt.datetime(2024, 7, 2, 2))]
    assert spark.read.parquet(path).count() == 2


def test_publish_and_scan_by_pattern(spark):
    ns = f"landing_{uuid.uuid4().hex[:6]}"
    root = tempfile.mkdtemp(prefix="postmart-cat-")
    catalog.ensure_namespace(spark, ns, f"{root}/{ns}.db")
    for month, n in (("202301", 1), ("202302", 2), ("202312", 3), ("202401", 4)):
        catalog.materialize(spark.range(n).withColumn("m", F.lit(month)), ns, f"csv_sales_{month}")
    catalog.materialize_view_sql(spark, ns, "first_month", f"SELECT id FROM {ns}.csv_sales_202301")
    listed = {(r.name, r.kind, r.rows) for r in catalog.published_objects(spark, ns).collect()}
    assert ("first_month", "view", 1) in listed and ("csv_sales_202312", "table", 3) in listed
    out = catalog.scan_tables_by_pattern(spark, ns.upper()[:8] + "%", "CSV_SALES_2023%", exclude="csv_sales_202312")
    assert out.columns[0] == "source_relation"
    assert rows(out.groupBy("source_relation").count()) == [(f"{ns}.csv_sales_202301", 1),
                                                           (f"{ns}.csv_sales_202302", 2)]
    spark.sql(f"DROP DATABASE {ns} CASCADE")


def test_load_seed_csv_keeps_values_exactly(spark):
    path = tempfile.mkdtemp(prefix="postmart-seed-") + "/cities.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,cityname,countryname,regionname\n1,Huzë,Anze,Far Shore\n2,Lima ,Per,West\n")
    seed = catalog.load_seed(spark, path, schemas.CITIES)
    assert rows(seed) == [(1, "Huzë", "Anze", "Far Shore"), (2, "Lima ", "Per", "West")]
    assert dict(seed.dtypes)["id"] == "int"


def test_export_folders_are_listed_by_few_tasks(spark):
    """One sale a day, made up for the test; each day has a folder of its own."""
    path = tempfile.mkdtemp(prefix="postmart-export-") + "/xml"
    days = spark.range(40).select(F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int")).alias("bought_date"))
    export.export_daily_xml(sales(spark).limit(1).drop("bought_date").crossJoin(days), path)
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    tracker, group = spark.sparkContext.statusTracker(), uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "list an export")
    try:
        back = export.read_daily_xml(spark, path)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tasks = [tracker.getStageInfo(stage).numTasks for job in tracker.getJobIdsForGroup(group)
             for stage in tracker.getJobInfo(job).stageIds]
    assert tasks and max(tasks) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
    assert back.count() == 40
