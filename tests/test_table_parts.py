"""Tables kept in parts, and fact loads that write only the months they change. All sales are made up for the tests."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from postmart import schemas
from postmart.plans.tables import TableStore, together
from postmart.plans.warehouse import load_fact_months, load_fact_sales
from tests.conftest import rows


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="postmart-parts-"))


def sales(spark, *found):
    """Staged sales of (transaction_id, day, qty); the other columns are the same in all."""
    return spark.createDataFrame(
        [(number, -1, "c", "p", "ch", day, 1, Decimal("2.00"), qty, Decimal("1.00"), None, None) for number, day, qty in found],
        "transaction_id string, sales_agent_key bigint, customer_key string, product_key string, channel_key string, "
        "bought_date_key int, geography_key int, total_amount decimal(18,2), qty int, price decimal(18,2), "
        "commission_pct decimal(5,4), commission_paid decimal(18,2)")


def test_a_load_writes_only_the_months_it_changes(spark, store):
    first = sales(spark, ("1", 20240105, 1), ("2", 20240220, 1), ("3", 20240301, 1), ("4", 20240302, 1), ("5", None, 1))
    load_fact_months(store, first, "2024-04-01 00:00:00")
    before = store.parts("fact_sales")
    assert set(before) == {0, 202401, 202402, 202403}
    # 2 changes, 4 moves to a new month, 6 is new; 1 is staged again unchanged.
    second = sales(spark, ("1", 20240105, 1), ("2", 20240220, 7), ("4", 20240402, 1), ("6", 20240221, 1))
    expected = load_fact_sales(store.read("fact_sales", schemas.FACT_SALES), second, "2024-05-01 00:00:00")
    expected = rows(expected)
    got = load_fact_months(store, second, "2024-05-01 00:00:00")
    after = store.parts("fact_sales")
    assert rows(got) == expected and rows(store.read("fact_sales")) == expected and len(expected) == 6
    assert {month for month in after if after[month] != before.get(month)} == {202402, 202403, 202404}
    version = store.current_version("fact_sales")
    assert rows(load_fact_months(store, second, "2024-06-01 00:00:00")) == expected
    assert store.current_version("fact_sales") == version  # nothing changed, nothing written


def test_a_fact_written_whole_is_taken_over(spark, store):
    old = load_fact_sales(spark.createDataFrame([], schemas.FACT_SALES), sales(spark, ("1", 20240105, 1), ("2", 20240220, 1)),
                          "2024-04-01 00:00:00")
    store.publish("fact_sales", old)
    assert store.parts("fact_sales") is None
    assert load_fact_months(store, sales(spark, ("3", 20240221, 1)), "2024-05-01 00:00:00").count() == 3
    assert set(store.parts("fact_sales")) == {202401, 202402}


def test_an_emptied_part_goes_and_an_empty_table_keeps_its_columns(spark, store):
    numbers = spark.range(6).withColumn("half", F.floor(F.col("id") / 3))
    store.publish_parts("numbers", numbers, F.col("half"))
    store.publish_parts("numbers", numbers.limit(0), F.col("half"), replaced=[1])
    assert rows(store.read("numbers")) == [(0, 0), (1, 0), (2, 0)]
    store.publish_parts("numbers", numbers.limit(0), F.col("half"), replaced=[0])
    assert store.read("numbers").columns == ["id", "half"] and store.read("numbers").count() == 0
    assert store.publish_parts("numbers", numbers.where("half = 1"), F.col("half"), replaced=[1]).count() == 3


def test_an_interrupted_write_is_never_read(spark, store):
    numbers = spark.range(4)
    store.publish_parts("numbers", numbers, F.col("id"))
    numbers.write.parquet(f"{store.path('numbers')}/parts/v000002")  # its list was never written
    assert store.read("numbers").count() == 4
    assert store.publish_parts("numbers", numbers.where("id = 1"), F.col("id"), replaced=[1]).count() == 4
    assert store.current_version("numbers") == "v000003"


def test_one_failing_job_leaves_the_others_complete(spark, store):
    def fail():
        raise ValueError("made up")

    with pytest.raises(ValueError, match="made up"):
        together(spark, [fail, lambda: store.publish("a", spark.range(3)), lambda: store.publish("b", spark.range(2))])
    assert store.read("a").count() == 3 and store.read("b").count() == 2
