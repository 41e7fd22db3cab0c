import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from postmart.operators import quality as q
from tests.conftest import rows

TS = dt.datetime


def test_amount_is_positive(spark):
    df = spark.createDataFrame([(1, Decimal("0.00")), (2, Decimal("-1.00")), (3, Decimal("2.00")), (4, None)],
                               "id int, total_amount decimal(18,2)")
    assert [r[0] for r in rows(q.amount_is_positive(df))] == [1, 2]


def test_equality_precision_and_duplicates(spark):
    a = spark.createDataFrame([("1", 0.12345678), ("2", 1.0), ("2", 1.0)], "id string, float_number double")
    b = spark.createDataFrame([("1", 0.12345679), ("2", 1.0)], "id string, float_number double")
    assert q.equality(a, b, precision=4).count() == 0
    diff = rows(q.equality(a, b, precision=8))
    assert [d[0] for d in diff] == ["a_minus_b", "b_minus_a"]
    with pytest.raises(ValueError):
        q.equality(a, b, compare_columns=["id"], exclude_columns=["id"])


def test_equal_rowcount_default_and_strict(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "g string")
    b = spark.createDataFrame([("x",), ("z",), (None,), (None,)], "g string")
    assert rows(q.equal_rowcount(a, b, by="g")) == [("x", 2, 1, 1)]
    strict = rows(q.equal_rowcount(a, b, by="g", strict=True))
    assert strict == [("x", 2, 1, 1), ("y", 1, 0, 1), ("z", 0, 1, 1), (None, 1, 2, 1)]


def test_fewer_rows_than(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "col_a int")
    b = spark.createDataFrame([(1,), (2,), (3,), (4,)], "col_a int")
    assert q.fewer_rows_than(a, b).count() == 0
    assert rows(q.fewer_rows_than(b, a)) == [(4, 3, 1)]
    assert rows(q.fewer_rows_than(a, a)) == [(3, 3, 1)]


def test_expression_is_true(spark):
    df = spark.createDataFrame([(1, Decimal("1"), 5), (2, None, 5), (3, Decimal("0"), 5), (4, Decimal("1"), 10)],
                               "id int, amount decimal(18,2), qty int")
    assert [r[0] for r in rows(q.expression_is_true(df, "amount > 0 and qty between 1 and 9"))] == [3, 4]
    assert [r[0] for r in rows(q.expression_is_true(df, "< 3", column="id"))] == [3, 4]


def test_recency_ignore_time(spark):
    yesterday = TS(2024, 6, 30)
    df = spark.createDataFrame([(1, yesterday)], "id int, created_at timestamp_ntz")
    now = "2024-07-01 08:00:00"
    assert q.recency(df, "created_at", "day", 1, now).count() == 1
    assert q.recency(df, "created_at", "day", 1, now, ignore_time_component=True).count() == 0
    assert q.recency(df.limit(0), "created_at", "day", 1, now).count() == 0


def test_at_least_one(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("b", None)], "field string, value int")
    assert rows(q.at_least_one(df, "value", by="field")) == [("b", 2)]
    assert q.at_least_one(df.limit(0), "value").count() == 1
    assert q.at_least_one(df, "value").count() == 0
    assert rows(q.at_least_one(df.where("field = 'b'"), "value")) == [(2,)]


def test_not_constant(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("b", 1), ("b", 2), ("c", None)], "k string, v int")
    assert rows(q.not_constant(df, "v", by="k")) == [("a", 1)]


def test_not_empty_string(spark):
    df = spark.createDataFrame([(1, ""), (2, "  "), (3, "\t"), (4, None), (5, "x")], "id int, s string")
    assert [r[0] for r in rows(q.not_empty_string(df, "s"))] == [1, 2]
    assert [r[0] for r in rows(q.not_empty_string(df, "s", trim_whitespace=False))] == [1]


def test_cardinality_equality(spark):
    a = spark.createDataFrame([("p1",), ("p1",), ("p2",)], "v string")
    b = spark.createDataFrame([("p1",), ("p2",)], "v string")
    assert rows(q.cardinality_equality(a, "v", b, "v")) == [("a", "p1", 2), ("b", "p1", 1)]
    assert q.cardinality_equality(a, "v", a, "v").count() == 0


def test_not_null_proportion_inclusive(spark):
    df = spark.createDataFrame([(i, i if i < 5 else None) for i in range(10)], "id int, point_5 int")
    assert q.not_null_proportion(df, "point_5", 0.5, 0.5).count() == 0
    assert q.not_null_proportion(df, "point_5", 0.6).count() == 1


def test_relationships_where(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert rows(q.relationships_where(child, "id", parent, "id")) == [(4,)]
    assert q.relationships_where(child, "id", parent, "id", from_condition="id <> 4").count() == 0


def test_mutually_exclusive_ranges(spark):
    d = dt.date
    df = spark.createDataFrame([(1, d(2020, 1, 1), d(2020, 2, 1)), (1, d(2020, 2, 1), d(2020, 3, 1)),
                                (1, d(2020, 3, 1), d(2020, 3, 1)), (1, d(2020, 3, 1), d(2020, 4, 1))],
                               "subscription_id int, valid_from date, valid_to date")
    assert q.mutually_exclusive_ranges(df, "valid_from", "valid_to", "subscription_id",
                                       zero_length_range_allowed=True).count() == 0
    bad = q.mutually_exclusive_ranges(df, "valid_from", "valid_to", "subscription_id")
    assert bad.count() == 1
    gap = spark.createDataFrame([(1, d(2020, 1, 1), d(2020, 1, 5)), (1, d(2020, 1, 6), d(2020, 2, 1)),
                                 (1, None, d(2020, 3, 1))], "subscription_id int, valid_from date, valid_to date")
    assert q.mutually_exclusive_ranges(gap, "valid_from", "valid_to", "subscription_id", gaps="not_allowed").count() == 3


def test_sequential_values_numeric_and_time(spark):
    df = spark.createDataFrame([(i,) for i in [2, 4, 6, 10, 10, 12]], "v int")
    got = rows(q.sequential_values(df, "v", 2))
    assert sorted(got) == [(10, 6), (10, 10)]
    ts = spark.createDataFrame([(TS(2024, 1, 1, h),) for h in (0, 1, 2, 4)], "t timestamp_ntz")
    assert rows(q.sequential_values(ts, "t", 1, datepart="hour")) == [(TS(2024, 1, 1, 4), TS(2024, 1, 1, 2))]
    big = spark.range(0, 5000).where("id <> 1234").withColumn("id", F.col("id").cast("bigint"))
    assert rows(q.sequential_values(big, "id")) == [(1235, 1233)]


def test_unique_combination(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (2, "a")], "m int, p string")
    assert rows(q.unique_combination(df, ["m", "p"])) == [(1, "a", 2), (1, None, 2)]


def test_accepted_range(spark):
    df = spark.createDataFrame([(-1,), (11,), (12,), (None,)], "id int")
    assert q.accepted_range(df, "id", -1, 11).count() == 1
    assert q.accepted_range(df, "id", -1, 11, inclusive=False).count() == 3
    assert q.accepted_range(df, "id", max_value="id * 0 + 100").count() == 0


def test_not_accepted_values_and_constraints(spark):
    df = spark.createDataFrame([("CH1",), ("CH1",), ("CH4",), (None,), ("ch1",)], "c string")
    assert rows(q.not_accepted_values(df, "c", ["CH4", "CH0", "ch1"])) == [("CH4",), ("ch1",)]
    got = rows(q.column_constraints(df, "c", not_null=True, unique=True, accepted_values=["CH1", "CH2"]))
    assert got == [("accepted_values", "CH4", 1), ("accepted_values", "ch1", 1), ("not_null", None, 1),
                   ("unique", "CH1", 2)]


def test_quality_report_counts_and_thresholds(spark):
    a = spark.createDataFrame([(1,), (2,), (2,)], "g int")
    b = spark.createDataFrame([(1,), (1,), (3,)], "g int")
    checks = [
        q.Check("rows", spark.createDataFrame([(1,), (2,)], "x int")),
        q.Check("warned", spark.createDataFrame([(1,)], "x int"), severity="warn"),
        q.Check("big_only", spark.createDataFrame([(1,), (5,)], "x int"), error_if="> 5", warn_if="> 0"),
        q.Check("filtered", spark.createDataFrame([(1,), (5,)], "x int"), where="x > 9"),
        q.Check("counts", q.equal_rowcount(a, b, by="g", strict=True)),
        q.Check("sets", q.equality(spark.createDataFrame([(1,), (2,), (4,)], "v int"),
                                   spark.createDataFrame([(1,)], "v int"))),
    ]
    got = {r.check_name: (r.failures, r.status) for r in q.quality_report(checks).collect()}
    assert got == {"rows": (2, "error"), "warned": (1, "warn"), "big_only": (2, "warn"), "filtered": (0, "pass"),
                   "counts": (4, "error"), "sets": (4, "error")}
