"""Analyses of resolved sales on small rows; all names, ids and amounts are made up for the tests."""

import datetime as dt
import statistics
from decimal import Decimal as D

from postmart import schemas
from postmart.jobs import analysis as jobs
from postmart.plans import analysis
from tests.conftest import rows


def test_distances_by_exact_city_name(spark):
    sales = spark.createDataFrame([("T1", 1, 1), ("T2", 1, 1), ("T3", 1, 2), ("T4", 1, 2), ("T5", 1, 3)],
                                  "transaction_id string, sales_agent_key long, geography_key int")
    offices = spark.createDataFrame([(1, "T1", "Perth"), (1, "T2", "Oslo"), (1, "T3", "oslo"), (2, "T4", "Oslo"),
                                     (1, "T5", "Oslo")], schemas.SALE_OFFICES)
    cities = spark.createDataFrame([(1, "Perth", "", ""), (2, "Oslo", "", ""), (3, "Lima", "", ""), (4, "Oslo", "", "")],
                                   schemas.CITIES)
    places = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 90.0), (4, 5.0, 5.0)], schemas.CITY_COORDINATES)
    got = {r[0]: r for r in analysis.product_distances(sales, offices, cities, places).collect()}
    assert got["T1"][2:] == ("Perth", "Perth", 0.0, 0.0)
    assert got["T2"].office_city == "Oslo" and abs(got["T2"].distance_mi - 3961 * 3.141592653589793 / 2) < 1e-6
    assert abs(got["T2"].distance_km / got["T2"].distance_mi - 1.60934) < 1e-9
    assert got["T3"][2:] == ("oslo", "Oslo", None, None)
    assert got["T4"][2:] == (None, "Oslo", None, None)
    assert got["T5"][2:] == ("Oslo", "Lima", None, None)


def test_price_in_force_on_the_day_of_sale(spark):
    night = dt.datetime(2023, 3, 10, 2)
    products = spark.createDataFrame([
        ("P", "a", "x", D("2.00"), dt.datetime(2023, 1, 2, 2)), ("P", "a", "x", D("3.00"), night),
        ("P", "b", "x", D("4.00"), night)], schemas.PRODUCT_SNAPSHOTS)
    sales = spark.createDataFrame([
        ("early", -1, "P", 20220101, 2, D("4.00")), ("before", -1, "P", 20230308, 2, D("4.00")),
        ("old price", -1, "P", 20230309, 2, D("4.00")), ("new price", -1, "P", 20230309, 2, D("8.00")),
        ("no amount", -1, "P", 20230401, 1, None)],
        "transaction_id string, sales_agent_key long, product_key string, bought_date_key int, qty int, total_amount decimal(18,2)")
    assert rows(analysis.wrong_prices(sales, products)) == [
        ("no amount", -1, "P", dt.date(2023, 4, 1), 1, None, D("4.00"), D("4.00"), None),
        ("old price", -1, "P", dt.date(2023, 3, 9), 2, D("4.00"), D("4.00"), D("8.00"), D("-4.00"))]


def test_unusual_days_against_python(spark):
    start = dt.date(2023, 1, 1)
    units = {"North": [5 + day * 7 % 4 for day in range(60)], "South": [0] * 59 + [1]}
    units["North"][40], units["North"][50] = 60, 0
    fact = [(region, int(f"{start + dt.timedelta(day):%Y%m%d}"), n)
            for region, days in units.items() for day, n in enumerate(days) if n]
    expected = []
    for region, days in units.items():
        for day in range(28, 60):
            mean, spread = statistics.mean(days[day - 28:day]), statistics.stdev(days[day - 28:day])
            if abs(days[day] - mean) > 3 * spread:
                expected.append((region, start + dt.timedelta(day), days[day]))
    fact = spark.createDataFrame(fact, "product_key string, bought_date_key int, qty int")
    products = spark.createDataFrame([("North", 1), ("South", 2)], "product_key string, geography_key int")
    places = spark.createDataFrame([(1, "North"), (2, "South")], "geography_key int, region_name string")
    got = analysis.unusual_days(fact, products, places)
    assert rows(got.select("region_name", "sale_date", "units")) == sorted(expected) and len(expected) >= 2
    assert analysis.unusual_days(fact.limit(0), products, places).count() == 0


def test_dashboard_table_has_every_sale_once(spark, tiny):
    from postmart.jobs import warehouse

    got = jobs.dashboard_sales_dataset(spark, tiny)
    fact = warehouse.refresh(spark, tiny, with_checks=False)["fact_sales"]
    total = "count(*)", "sum(qty)", "sum(total_amount)", "count(DISTINCT transaction_id, sales_agent_key)"
    assert got.selectExpr(*total).first() == fact.selectExpr(*total).first()
    assert got.where("product_name IS NULL OR region_name IS NULL OR channel_name IS NULL").count() == 0
    assert got.where("(reseller_name IS NULL) != (sales_agent_key = -1)").count() == 0
