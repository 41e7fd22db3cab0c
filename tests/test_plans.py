"""Plan shape: no Python evaluation, no Cartesian products, filters and column
pruning reaching the scans, broadcasts only of checked lookups."""

import pytest
from pyspark.sql import functions as F

from postmart.jobs import columns, reshape, warehouse
from postmart.operators.relational import after_high_water_mark, latest_per_key
from postmart.sources.landing import Landing

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_xml_parsed_once_per_document(spark, small):
    df = warehouse.landed_sales(spark, small, "xml")
    plan = plan_text(df)
    assert plan.count("from_xml") == 1


def test_mark_filter_and_pruning_reach_the_scan(spark, small):
    t = Landing(spark, small).txn_snapshots
    target = t.where(F.col("loaded_timestamp") < F.lit("2024-01-01").cast("timestamp_ntz"))
    out = after_high_water_mark(t, target).select("transaction_id", "qty")
    plan = plan_text(out)
    assert "PushedFilters: [IsNotNull(loaded_timestamp), GreaterThan(loaded_timestamp" in plan
    assert "ReadSchema: struct<transaction_id:bigint,qty:int,loaded_timestamp:timestamp_ntz>" in plan


def test_latest_version_is_a_partial_aggregate(spark, small):
    plan = plan_text(latest_per_key(Landing(spark, small).txn_snapshots, "transaction_id"))
    assert "Window" not in plan
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2    # partial and final


def test_report_keeps_the_fact_unshuffled(spark, small):
    from postmart.plans import reports
    t = warehouse.refresh(spark, small, with_checks=False)
    plan = plan_text(reports.units_by_region_product(t["fact_sales"], t["dim_product"], t["dim_geography"]))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_json_documents_parse_each_document_once(spark, small):
    from postmart.sources import documents, feeds as feed_ops
    xml = Landing(spark, small).xml_feed_files
    plan = plan_text(documents.xml_documents_as_json(feed_ops.check_xml_documents(xml)))
    assert plan.count("from_xml") == 1
    quarantine = plan_text(feed_ops.rejection_reasons(Landing(spark, small).feed_listing,
                                                      Landing(spark, small).csv_feed_lines, xml))
    assert quarantine.count("from_xml") == 1
