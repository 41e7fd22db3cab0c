import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from postmart.operators import relational as rel
from postmart.operators.generators import calendar, date_spine, generate_series
from postmart.operators.merge import upsert
from tests.conftest import rows

TS = dt.datetime


def test_latest_per_key_order_nulls_and_ties(spark):
    data = [
        ("k1", "old", TS(2023, 1, 1)),
        ("k1", "new", TS(2023, 2, 1)),
        ("k1", "null", None),
        ("k2", "a", TS(2023, 1, 1)),
        ("k2", "b", TS(2023, 1, 1)),      # tie on time: the greater remaining value wins
        ("k3", "only-null", None),
        ("k4", "x", TS(2023, 1, 1)),
        ("k4", "x", TS(2023, 1, 1)),      # exact repeat collapses
    ]
    df = spark.createDataFrame(data, "k string, v string, loaded_timestamp timestamp_ntz")
    got = rows(rel.latest_per_key(df, "k"))
    assert got == [("k1", "new", TS(2023, 2, 1)), ("k2", "b", TS(2023, 1, 1)), ("k3", "only-null", None),
                   ("k4", "x", TS(2023, 1, 1))]
    # The winner does not depend on partitioning.
    again = rows(rel.latest_per_key(df.repartition(5, "v"), "k"))
    assert again == got


def test_deduplicate_directions(spark):
    df = spark.createDataFrame([(1, "e", 1), (1, "e", 2), (2, "e", 1), (3, None, 1)],
                               "user_id int, event string, version int")
    assert rows(rel.deduplicate(df, "user_id", "version desc")) == [(1, "e", 2), (2, "e", 1), (3, None, 1)]
    assert rows(rel.deduplicate(df, "user_id", "version")) == [(1, "e", 1), (2, "e", 1), (3, None, 1)]
    mixed = rel.deduplicate(df, "user_id", ["version desc", "event asc"])
    assert rows(mixed) == [(1, "e", 2), (2, "e", 1), (3, None, 1)]


def test_star_and_blank_to_null(spark):
    df = spark.createDataFrame([("a", "", " ", 1)], "field_1 string, field_2 string, field_3 string, n int")
    assert rel.star(df, exclude=["FIELD_3"], prefix="p_").columns == ["p_field_1", "p_field_2", "p_n"]
    assert rel.star(df, exclude=df.columns).columns == []
    assert rows(rel.blank_to_null(df)) == [("a", None, " ", 1)]


def test_new_rows_null_safe(spark):
    src = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    tgt = spark.createDataFrame([("a",), (None,)], "k string")
    assert rows(rel.new_rows(src, tgt, "k")) == [("b",)]


def test_with_scalar_default_and_null_first_cell(spark):
    df = spark.createDataFrame([("x",), ("y",)], "c string")
    empty = spark.createDataFrame([], "v int")
    null_first = spark.createDataFrame([(None,)], "v int")
    assert rows(rel.with_scalar(df, empty, "s", default=7)) == [("x", 7), ("y", 7)]
    assert rows(rel.with_scalar(df, null_first, "s", default=7)) == [("x", None), ("y", None)]
    ordered = spark.createDataFrame([(1,), (3,), (2,)], "v int").orderBy(F.col("v").desc())
    assert rows(rel.with_scalar(df, ordered, "s")) == [("x", 3), ("y", 3)]


def test_column_values(spark):
    data = [("a", "left"), ("b", "right"), ("c", "left"), ("e", "left"), ("g", "left"), ("a", "left")]
    df = spark.createDataFrame(data, "field string, condition string")
    got = rows(rel.column_values(df, "field", where=F.col("condition") == "left"))
    assert got == [(1, "a", 2), (2, "c", 1), (3, "e", 1), (4, "g", 1)]
    limited = rows(rel.column_values(df, "field", max_records=2))
    assert limited == [(1, "a", 2), (2, "b", 1)]
    fallback = rows(rel.column_values(df, "field", where=F.col("condition") == "none", default="zz"))
    assert fallback == [(1, "zz", 0)]


def test_pivot_zero_cells_and_slugs(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue's"), ("M", "red")], "size string, color string")
    out = rel.pivot(df, "size", "color", ["red", "blue's"])
    assert out.columns == ["size", "red", "blues"]
    assert rows(out) == [("M", 1, 0), ("S", 1, 1)]
    gt = rel.pivot(spark.createDataFrame([("a", 5), ("a", 1)], "k string, v int"), "k", "v", [2], cmp=">",
                   prefix="over_")
    assert rows(gt) == [("a", 1)]


def test_unpivot_keeps_nulls(spark):
    data = [(1, dt.date(2017, 1, 20), "churned", "s1", True), (2, dt.date(2017, 1, 20), None, "s2", False),
            (3, dt.date(2017, 1, 20), "active", None, True)]
    df = spark.createDataFrame(data, "customer_id int, created_at date, status string, segment string, "
                                     "is_updated boolean")
    out = rel.unpivot(df, exclude=["customer_id", "created_at"])
    assert out.count() == 9
    got = rows(out.where("customer_id = 2"))
    assert got == [(2, dt.date(2017, 1, 20), "is_updated", "false"), (2, dt.date(2017, 1, 20), "segment", "s2"),
                   (2, dt.date(2017, 1, 20), "status", None)]


def test_union_relations_first_seen_types(spark):
    a = spark.createDataFrame([(1, "a", "pi"), (2, "b", "7")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(3, "red", 7)], "id int, favorite_color string, favorite_number int")
    out = rel.union_relations([a, b], ["t1", "t2"])
    assert out.columns == ["source_relation", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    assert rows(out) == [("t1", 1, "a", "pi", None), ("t1", 2, "b", "7", None), ("t2", 3, None, "7", "red")]
    with pytest.raises(ValueError):
        rel.union_relations([a, b], ["t1", "t2"], include=["id"], exclude=["name"])


def test_after_high_water_mark(spark):
    src = spark.createDataFrame([(1, TS(2023, 1, 1)), (2, TS(2023, 1, 2)), (3, None), (4, TS(2023, 1, 3))],
                                "id int, loaded_timestamp timestamp_ntz")
    empty = spark.createDataFrame([], "id int, loaded_timestamp timestamp_ntz")
    assert rel.after_high_water_mark(src, empty).count() == 4
    target = src.where("id <= 2")
    assert rows(rel.after_high_water_mark(src, target)) == [(4, TS(2023, 1, 3))]
    plan = rel.after_high_water_mark(src.where("id > 0"), target)._jdf.queryExecution().optimizedPlan().toString()
    assert "2023-01-02" in plan


def test_upsert_type1(spark):
    schema = "k string, name string, email string, agent bigint, loaded_timestamp timestamp_ntz"
    target = spark.createDataFrame([
        ("a", "Ann", None, 1, TS(2023, 1, 1)),
        ("b", "Bob", "b@x", 1, TS(2023, 1, 1)),
        ("c", "Cy", "c@x", 1, TS(2023, 1, 1)),
    ], schema)
    source = spark.createDataFrame([
        ("a", "Ann", "a@x", 2),      # NULL -> value is a change; agent is not tracked
        ("b", "Bob", "b@x", 2),      # unchanged: keeps its stamp
        ("d", "Dee", None, 3),       # new
    ], "k string, name string, email string, agent bigint")
    out = rows(upsert(target, source, "k", ["name", "email"], "2024-01-01 00:00:00"))
    assert out == [
        ("a", "Ann", "a@x", 1, TS(2024, 1, 1)),
        ("b", "Bob", "b@x", 1, TS(2023, 1, 1)),
        ("c", "Cy", "c@x", 1, TS(2023, 1, 1)),
        ("d", "Dee", None, 3, TS(2024, 1, 1)),
    ]


def test_generate_series_and_date_spine(spark):
    assert [r[0] for r in generate_series(spark, 10).collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        generate_series(spark, 0)
    days = date_spine(spark, "day", "2018-01-01", "2018-01-10")
    assert days.count() == 9 and days.columns == ["date_day"]
    assert days.agg(F.max("date_day")).first()[0] == dt.date(2018, 1, 9)
    assert date_spine(spark, "month", "2023-01-31", "2023-03-01").count() == 2
    with pytest.raises(ValueError):
        date_spine(spark, "day", "2018-01-10", "2018-01-10")


def test_calendar_rows(spark):
    cal = calendar(spark)
    assert cal.count() == 29220 and len(cal.columns) == 29
    r = cal.where("date_key = 20210101").first()
    assert r.week_of_year_iso == "2020-W53-5" and r.year_actual == 2020 and r.day_of_week == 5
    assert r.day_name == "Friday   " and r.month_name == "January  " and r.day_suffix == "1st"
    assert r.quarter_name == "First" and r.first_day_of_week == dt.date(2020, 12, 28)
    last = cal.where("date_key = 20491231").first()
    assert last.epoch == 2524521600 and last.mmddyyyy == "12312049" and last.weekend_indr is False
    suffixes = {r.day_of_month: r.day_suffix for r in cal.where("month_actual = 1 and year_actual = 2023")
                .select("day_of_month", "day_suffix").collect()}
    assert suffixes[2] == "2nd" and suffixes[3] == "3rd" and suffixes[11] == "11th" and suffixes[22] == "22nd"
    assert cal.where("year(date_actual) <> year_actual").count() == 136


def test_project_source_feeds_two_names(spark):
    df = spark.createDataFrame([("CH1", "web", TS(2023, 1, 1))], "channel_id string, channel_name string, "
                                                                 "loaded_timestamp timestamp_ntz")
    out = rel.project_source(df, {"channel_key": "channel_id", "original_channel_id": "channel_id",
                                  "channel_name": "channel_name"})
    assert out.columns == ["channel_key", "original_channel_id", "channel_name"]
    assert rows(out) == [("CH1", "CH1", "web")]


def test_append_new_rows(spark):
    import tempfile
    from postmart.plans.incremental import append_new_rows
    from pyspark.sql.types import StructType
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": "id", "type": "integer", "nullable": True, "metadata": {}},
        {"name": "loaded_timestamp", "type": "timestamp_ntz", "nullable": True, "metadata": {}}]})
    path = tempfile.mkdtemp(prefix="postmart-append-") + "/t"
    src = spark.createDataFrame([(1, TS(2023, 1, 1)), (2, TS(2023, 1, 2))], schema)
    assert append_new_rows(spark, path, schema, src, lambda d: d).count() == 2
    more = src.unionByName(spark.createDataFrame([(3, TS(2023, 1, 3)), (4, None)], schema))
    assert rows(append_new_rows(spark, path, schema, more, lambda d: d)) == [(3, TS(2023, 1, 3))]
    assert spark.read.parquet(path).count() == 3


def test_upsert_broadcast_and_shuffle_paths_agree(spark):
    target = spark.createDataFrame([(k, f"n{k}", None if k % 3 else "e", TS(2023, 1, 1)) for k in range(20)]
                                   + [(None, "nullkey", None, TS(2023, 1, 1))],
                                   "k int, name string, email string, loaded_timestamp timestamp_ntz")
    source = spark.createDataFrame([(k, f"n{k}" if k % 2 else "changed", "e") for k in range(10, 30)]
                                   + [(None, "nullkey", "x")], "k int, name string, email string")
    small = rows(upsert(target, source, "k", ["name", "email"], "2024-01-01 00:00:00"))
    big = rows(upsert(target, source, "k", ["name", "email"], "2024-01-01 00:00:00", broadcast_max_rows=0))
    assert small == big and len(small) == 31
    plan = upsert(target, source, "k", ["name", "email"], "2024-01-01 00:00:00")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "SortMergeJoin" not in plan


def test_column_values_order_by_aggregate(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 9), ("c", 5)], "v string, t int")
    got = rows(rel.column_values(df, "v", order_by=F.max("t")))
    assert got == [(1, "b", 1), (2, "c", 1), (3, "a", 2)]
