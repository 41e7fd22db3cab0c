"""The latest sales are staged once; later steps neither choose them again nor shuffle them to their members."""

from pyspark.sql import functions as F

from postmart import schemas
from postmart.jobs._common import landing_tables
from postmart.operators import merge
from postmart.plans import persons, staging, warehouse
from postmart.plans.changes import ChangeLog
from postmart.plans.tables import TableStore
from postmart.streaming import facts
from tests.conftest import rows


def _feed(spark, *sales):
    """Landed feed rows made up for the test: (transaction, reseller, file, record, first name, landed)."""
    made = spark.createDataFrame(sales, "transaction_id string, reseller_id bigint, imported_file string, record_no int, "
                                        "customer_first_name string, loaded string")
    made = made.withColumn("loaded_timestamp", F.col("loaded").cast("timestamp_ntz"))
    return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schemas.FEED_SALE.fields])


def test_latest_of_feeds_equals_each_feed_and_marks_the_newest(spark):
    csv = _feed(spark, ("T1", 7, "a", 2, "old", "2024-01-01"), ("T1", 7, "b", 2, "csv", "2024-01-03"),
                ("T2", 7, "a", 3, "csv", "2024-01-01"), (None, None, "a", 4, "csv", "2024-01-01"))
    xml = _feed(spark, ("T1", 7, "x", 1, "xml", "2024-01-02"), ("T2", 7, "x", 2, "xml", "2024-01-02"),
                ("T3", 8, "x", 3, "xml", None))
    both = staging.latest_of_feeds(csv, xml)
    for feed, landed in (("csv", csv), ("xml", xml)):
        assert rows(both.where(F.col("feed") == feed).drop("feed", "newest")) == rows(staging.latest_feed_sales(landed))
    assert rows(both.where("newest").drop("feed", "newest")) == rows(staging.latest_feed_sales(csv.unionByName(xml)))


def test_staged_sales_are_not_shuffled_again(spark, tiny, tmp_path, capsys):
    landing = landing_tables(spark, tiny)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many customers
    try:
        st = warehouse.stage(landing, TableStore(spark, str(tmp_path)))
        sales = warehouse.staged_sales(landing, st)
        sales.explain()
        plan = capsys.readouterr().out
        assert "hashpartitioning(customer_id" not in plan and "hashpartitioning(transaction_id" not in plan
        assert rows(sales) == rows(warehouse.staged_sales(landing, warehouse.stage(landing)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_large_batch_changes_the_same_rows(spark, monkeypatch):
    old = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, None, None)], "id int, name string, loaded_timestamp timestamp_ntz")
    new = spark.createDataFrame([(1, "a"), (2, "c"), (3, "d"), (4, None)], "id int, name string")
    small = rows(merge.changed_rows(old, new, ["id"], "2024-01-01 00:00:00"))
    monkeypatch.setattr(merge, "MERGE_BROADCAST_MAX_ROWS", 0)
    assert rows(merge.changed_rows(old, new, ["id"], "2024-01-01 00:00:00")) == small
    assert sorted(r[0].id for r in small) == [2, 3, 4]


def test_persons_are_known_by_a_digest(spark):
    """Customers made up for the test."""
    customers = spark.createDataFrame([("k1", "Ann", "Lee", "a@x.test"), ("k2", " ann", "LEE", "A@x.test"), ("k3", "Ann", "Lee", None),
                                       ("k4", "Ann", "Lee", "")], "customer_key string, first_name string, last_name string, email string")
    found = {r.customer_key: r.identity for r in persons.identified(customers).collect()}
    assert {len(identity) for identity in found.values()} == {16}
    assert found["k1"] == found["k2"] and len(set(found.values())) == 3


def test_retention_reads_sales_once(spark, capsys):
    """Customers and sales made up for the test."""
    customers = spark.createDataFrame([("k1", "Ann", "Lee", "a@x.test"), ("k2", "Bo", "Ray", "b@x.test")],
                                      "customer_key string, first_name string, last_name string, email string")
    sales = spark.createDataFrame([("k1", 20240105, 2), ("k1", 20240301, None), ("k2", 20240210, 3), ("k2", None, 9)],
                                  "customer_key string, bought_date_key int, total_amount int")
    found = persons.retention(customers, sales.withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)")))
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("ExistingRDD") + plan.count("LocalTableScan") == 2
    assert sorted((r.cohort.month, r.month.month, r.cohort_size, r.active, int(r.total_amount)) for r in found.collect()) == [
        (1, 1, 1, 1, 2), (1, 2, 1, 0, 0), (1, 3, 1, 1, 0), (2, 2, 1, 1, 3), (2, 3, 1, 0, 0)]


def test_folded_sales_stay_where_they_are(spark, tiny, tmp_path, capsys, monkeypatch):
    """A batch's fact rows are written without sending its sales over the network, and give the refreshed fact."""
    landing = landing_tables(spark, tiny)
    st = warehouse.stage(landing, TableStore(spark, str(tmp_path)), latest=False)
    ctx = facts.FoldContext(TableStore(spark, str(tmp_path / "fold")), st, landing.customers)
    write = ChangeLog.write

    def explained(log, batch, changed):
        if "fact_sales" in log.name:
            changed.explain()
        write(log, batch, changed)

    monkeypatch.setattr(ChangeLog, "write", explained)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many customers
    try:
        for feed, landed in (("direct", landing.transactions), ("csv", st.csv_landed)):
            facts.fold_batch(ctx, feed, landed, "b0")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "hashpartitioning(transaction_id" not in plan and "hashpartitioning(customer_id" not in plan
    expected = warehouse.staged_sales(landing, warehouse.stage(landing)).where("transaction_id not like 'TX%'")
    assert rows(facts.read_fact_sales(ctx).drop("loaded_timestamp")) == rows(expected)
