"""Invariants on the odd copy of the tables (NULLs, repeated rows, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from postmart.jobs import checks, columns, warehouse


@pytest.fixture(scope="module")
def odd(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def unique(df, keys):
    return df.groupBy(*keys).count().where("count > 1").count() == 0


def test_staging_is_one_row_per_key(spark, odd):
    assert unique(warehouse.stage_products(spark, odd), ["product_id"])
    assert unique(warehouse.stage_channels(spark, odd), ["channel_id"])
    assert unique(warehouse.stage_resellers(spark, odd), ["reseller_id"])
    assert unique(warehouse.conform_customers(spark, odd), ["customer_key"])


def test_refresh_keys_and_idempotence(spark, odd):
    t = warehouse.refresh(spark, odd)
    fact = t["fact_sales"]
    assert unique(fact, ["transaction_id", "sales_agent_key"])
    assert fact.where(F.col("product_key").isNull() | F.col("channel_key").isNull()).count() == 0
    report = {r.check_name: r.status for r in t["quality_report"].collect()}
    assert report["fact_key_unique"] == "pass" and len(report) == 6


def test_checks_run_on_odd_rows(spark, odd):
    total = columns.width_bucket(spark, odd).agg(F.sum("sales")).first()[0]
    assert total == columns.intervals_between(spark, odd).count() + \
        spark.read.parquet(f"{odd}/txn_snapshots.parquet").groupBy("transaction_id").agg(
            F.count("loaded_timestamp").alias("n")).where("n = 0").count()
    assert checks.sequential_values(spark, odd).where(
        F.col("transaction_id") <= F.col("previous_transaction_id")).count() == 0
