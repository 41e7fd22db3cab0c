"""Fold newly landed sales into the customer dimension and the sales fact, one
micro-batch at a time.

A micro-batch writes only what it brings, under its own batch id: first the customers
of its sales, then a fact row for each landed version (:mod:`postmart.plans.changes`).
Sales are not shuffled for it: older versions are told from the latest one when the
table is read or merged. Of all versions of a sale the latest landed one counts,
so batches may arrive in any order, late sales included, and a replayed batch finds its
rows already written. A sale whose latest version no longer resolves leaves the fact,
exactly as a full refresh would have it. Changes are merged into one table once in a
while, so that readers never open very many small files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart import schemas
from postmart.plans import staging
from postmart.plans.changes import ChangeLog
from postmart.plans.tables import TableStore
from postmart.plans.warehouse import FACT_KEYS, Staged

FEEDS = ("direct", "csv", "xml")

#: What orders the landed versions of a sale: for direct sales the whole landed row, as in a
#: full refresh, and for reseller sales the time and place of the record that was landed.
DIRECT_VERSION = ["landed_timestamp", "customer_id", "product_key", "total_amount", "qty", "channel_key", "bought_date_key"]
FEED_VERSION = ["landed_timestamp", "record_no", "imported_file"]

#: Batches after which a feed's changes are merged into one table.
COMPACT_AFTER = 50


@dataclass
class FoldContext:
    store: TableStore
    staged: Staged          # staged products, channels and resellers
    customers: DataFrame    # customer snapshots (all landing rows)

    def customer_changes(self, feed: str) -> ChangeLog:
        return ChangeLog(self.store, f"stream/dim_customer/{feed}", ["customer_key"],
                         ["loaded_timestamp"] if feed == "direct" else FEED_VERSION)

    def fact_changes(self, feed: str) -> ChangeLog:
        return ChangeLog(self.store, f"stream/fact_sales/{feed}", FACT_KEYS,
                         DIRECT_VERSION if feed == "direct" else FEED_VERSION)


def _direct_changes(ctx: FoldContext, batch: DataFrame, batch_name: str) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """The customers that a batch of direct sales names, and a function giving its fact rows."""
    members = ctx.staged
    buyers = ctx.store.publish(f"stream/buyers/{batch_name}", batch.select("customer_id").distinct())
    known = ctx.customers.join(buyers, "customer_id", "left_semi")
    no_feed = batch.sparkSession.createDataFrame([], schemas.FEED_SALE)

    def fact_rows() -> DataFrame:
        unknown = ctx.store.publish(f"stream/unknown_customers/{batch_name}", staging.unknown_customers(buyers, ctx.customers))
        matched = staging.match_direct_sales(batch, members.products, members.channels, ctx.customers,
                                             members.lookups_checked, unknown)
        return staging.direct_fact_rows(matched.withColumns({"landed_timestamp": F.col("loaded_timestamp"),
                                                             "resolved": F.expr(staging.DIRECT_RESOLVED)}),
                                        ["landed_timestamp", "customer_id", "resolved"])

    return staging.conform_customers(known, no_feed, members.resellers, members.lookups_checked), fact_rows


def _feed_changes(ctx: FoldContext, batch: DataFrame) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """The customers of a batch of reseller sales, and a function giving its fact rows."""
    members = ctx.staged
    landed = batch.withColumn("landed_timestamp", F.col("loaded_timestamp"))

    def fact_rows() -> DataFrame:
        matched = staging.match_feed_sales(landed, members.products, members.channels, members.resellers, members.lookups_checked)
        return staging.feed_fact_rows(matched.withColumn("resolved", F.expr(staging.FEED_RESOLVED)),
                                      [*FEED_VERSION, "customer_id", "resolved"])

    return staging.conform_feed_customers(landed, members.resellers, members.lookups_checked, FEED_VERSION), fact_rows


def fold_batch(ctx: FoldContext, feed: str, batch: DataFrame, batch_name: str) -> None:
    """Fold one micro-batch of landed rows of ``feed`` ('direct', 'csv' or 'xml').

    ``batch_name`` must be the same whenever the same rows are replayed.
    """
    customers, facts = ctx.customer_changes(feed), ctx.fact_changes(feed)
    if facts.has(batch_name):
        return
    loaded_at = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    changed, fact_rows = _direct_changes(ctx, batch, batch_name) if feed == "direct" else _feed_changes(ctx, batch)
    customers.write(batch_name, changed.withColumn("loaded_timestamp", loaded_at))
    # The customer key is a digest as long as the rest of the row, so it is made when the fact is read.
    facts.write(batch_name, fact_rows().drop("customer_key").withColumn("loaded_timestamp", loaded_at))
    for log in (customers, facts):
        if len(log.waiting()) >= COMPACT_AFTER:
            log.compact()


def _all_feeds(store: TableStore, logs: list[ChangeLog], schema, condition: str, **derived: Column) -> DataFrame:
    found = store.spark.createDataFrame([], schema)
    for log in logs:
        rows = log.read()
        if rows is not None:
            found = found.unionByName(rows.where(condition).withColumns(derived).select(*schema.fieldNames()))
    return found


def read_fact_sales(ctx: FoldContext) -> DataFrame:
    """The fact table as all folded batches leave it."""
    return _all_feeds(ctx.store, [ctx.fact_changes(feed) for feed in FEEDS], schemas.FACT_SALES, "resolved",
                      customer_key=staging.fact_customer_key())


def read_dim_customer(ctx: FoldContext) -> DataFrame:
    """The customer dimension as all folded batches leave it: the customers of folded sales."""
    return _all_feeds(ctx.store, [ctx.customer_changes(feed) for feed in FEEDS], schemas.DIM_CUSTOMER, "true")


def stream_fact_sales(spark: SparkSession, ctx: FoldContext, landed: dict[str, tuple[str, object]],
                      checkpoint_root: str, max_files_per_trigger: int = 50) -> DataFrame:
    """Stream each landed sales table (``{feed: (parquet folder, schema)}``) in landing
    order and fold every micro-batch into the warehouse; runs until the landed
    files are consumed (available-now trigger) and returns the fact table.

    Batches are named by the id that the checkpoint gives the stream and their number in it.
    """
    for feed in FEEDS:
        if feed not in landed:
            continue
        folder, schema = landed[feed]
        checkpoint = f"{checkpoint_root}/{feed}"

        def fold(batch: DataFrame, number: int, feed=feed, checkpoint=checkpoint) -> None:
            stream_id = spark.read.json(f"{checkpoint}/metadata").first().id
            fold_batch(ctx, feed, batch, f"{stream_id}-{number:09d}")

        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
                  .parquet(folder))
        q = (stream.writeStream.queryName(f"fold_{feed}_sales").foreachBatch(fold)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
    return read_fact_sales(ctx)
