import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from postmart import functions as fn
from postmart.plans.staging import direct_customer_key


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("x")).collect()]


def test_surrogate_key_vectors(spark):
    got = one(spark, fn.surrogate_key("a", "b", "c"), [("a", "b", "c"), ("a", None, "c")],
              "a string, b string, c string")
    assert got == ["7b193b3d33184464106f41ddf733783b", "c5fd1b92380c6222ab0ef67839208624"]


def test_direct_customer_key(spark):
    assert one(spark, direct_customer_key(F.col("c")), [("A1",)], "c string") == [
        "018b06277e2653d9bf0408f534ce051f"]


def test_reseller_id_from_filename(spark):
    names = [("DailySales_20231306_1004.csv",), ("x_1004.csv.partial",), (".keep",), ("noid.csv",),
             ("a_.csv",), ("a_12x.csv",), (None,)]
    assert one(spark, fn.reseller_id_from_filename("n"), names, "n string") == [1004, 1004, None, None, None,
                                                                                None, None]


def test_customer_natural_id(spark):
    got = one(spark, fn.customer_natural_id("r", "t"), [(1003, "TC17"), (None, "TC1"), (1003, None)],
              "r bigint, t string")
    assert got == ["1003-TC17", None, None]


def test_date_key_with_and_without_time(spark):
    moment = fn.parse_feed_date("d", "yyyy-MM-dd")
    got = one(spark, fn.date_key(moment), [("2023-01-31",), ("2023-01-31 10:11:12",), ("2023-02-30",),
                                           ("2023-1-31",), ("2023-01-31 25:00:00",), (None,)], "d string")
    assert got == [20230131, 20230131, None, None, None, None]
    xml = fn.parse_feed_date("d", "yyyyMMdd")
    assert one(spark, fn.date_key(xml), [("20230131",), ("20230131 10:11:12",), ("20230230",)], "d string") == [
        20230131, 20230131, None]


def test_commission_paid_half_up(spark):
    got = one(spark, fn.commission_paid("a", "p"), [(Decimal("0.25"), Decimal("0.1000")), (None, Decimal("0.1")),
                                                    (Decimal("6.90"), Decimal("0.1765"))],
              "a decimal(18,2), p decimal(5,4)")
    assert got == [Decimal("0.03"), None, Decimal("1.22")]


def test_safe_add_subtract(spark):
    data = [(1, None, 3), (None, None, 2), (None, None, None)]
    schema = "a int, b int, c int"
    assert one(spark, fn.safe_add("a", "b", "c"), data, schema) == [4, 2, 0]
    assert one(spark, fn.safe_subtract("a", "b", "c"), data, schema) == [-2, -2, 0]


def test_safe_divide(spark):
    got = one(spark, fn.safe_divide("n", "d"), [(6, 0), (10, 5), (0, 5), (7, 2), (None, 1)], "n int, d int")
    assert got == [None, 2.0, 0.0, 3.5, None]


def test_width_bucket(spark):
    expr = fn.width_bucket("x", 200000, 600000, 4)
    got = one(spark, expr, [(Decimal("190000"),), (Decimal("399999.99"),), (Decimal("400000"),),
                            (Decimal("610000"),), (None,)], "x decimal(18,2)")
    assert got == [0, 2, 3, 5, None]
    assert one(spark, fn.width_bucket("x", 0, 100, 10), [(-25.0,), (0.0,), (10.0,), (99.99,), (100.0,)],
               "x double") == [0, 1, 2, 10, 11]


def test_haversine(spark):
    data = [(48.864716, 2.349014, 52.379189, 4.899431)]
    schema = "a double, b double, c double, d double"
    km = one(spark, fn.haversine_distance("a", "b", "c", "d", "km"), data, schema)[0]
    mi = one(spark, fn.haversine_distance("a", "b", "c", "d"), data, schema)[0]
    assert round(km) == 430 and round(mi) == 267
    with pytest.raises(ValueError):
        fn.haversine_distance("a", "b", "c", "d", "ft")


URLS = [
    ("https://www.example.com/a/b?utm_source=news&x=1",),
    ("example.com:8080/path/",),
    ("android-app://com.example.app/deep",),
    ("http://host?utm_source=",),
    ("host",),
    ("http://u@h.example/p#frag?q",),
    ("https://x.test/?xutm_source=abc&utm_source=def",),
    (None,),
]


def test_url_host(spark):
    got = one(spark, fn.url_host("u"), URLS, "u string")
    assert got == ["www.example.com", "example.com:8080", "com.example.app", "host", "host", "u@h.example",
                   "x.test", None]


def test_url_path(spark):
    got = one(spark, fn.url_path("u"), URLS, "u string")
    assert got == ["a/b", "path/", "/com.example.app/deep", "", "host", "p#frag", "", None]


def test_url_parameter(spark):
    got = one(spark, fn.url_parameter("u", "utm_source"), URLS, "u string")
    assert got == ["news", None, None, None, None, None, "abc", None]


def test_slugify(spark):
    got = one(spark, fn.slugify("s"), [("0Hell0 world-hi",), ("!!!",), (None,), ("Pier & Gulls",),
                                       ("blue's",), ("Íthvesaan  --  Row",)], "s string")
    assert got == ["_0hell0_world_hi", "", "", "pier__gulls", "blues", "thvesaan_row"]


def test_intervals_between(spark):
    data = [(dt.date(2023, 1, 31), dt.datetime(2023, 2, 1, 0, 1)), (dt.date(2023, 2, 10), dt.datetime(2023, 2, 9))]
    schema = "a date, b timestamp_ntz"
    assert one(spark, fn.intervals_between("a", "b", "month"), data, schema) == [1, 0]
    assert one(spark, fn.intervals_between("a", "b", "day"), data, schema) == [1, -1]
