"""Every earlier name and e-mail of each customer, with the period in which it held.

The customer dimension keeps only the latest texts. ``customer_history`` is extended by
each load: only customers with newly landed rows are worked out again, from their known
periods and the new rows. Loads must come in the order of their load times; loading the
same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart import schemas
from postmart.operators.relational import high_water_mark
from postmart.plans.tables import TableStore

_TEXTS = ["first_name", "last_name", "email"]


def periods(versions: DataFrame) -> DataFrame:
    """One row per period in which a customer's three texts stayed the same.

    ``versions`` are snapshot rows. Of several with one load time the greatest counts.
    Texts compare exactly and NULL equals NULL; a value that returns opens a new period.
    """
    texts, by_time = F.struct(*_TEXTS), Window.partitionBy("customer_id").orderBy("valid_from")
    loads = versions.groupBy("customer_id", F.col("loaded_timestamp").alias("valid_from")).agg(F.max(texts).alias("texts"))
    changed = loads.withColumn("before", F.lag("texts").over(by_time)).where(~F.col("texts").eqNullSafe(F.col("before")))
    return (changed.withColumn("valid_to", F.lead("valid_from").over(by_time))
            .select("customer_id", *(F.col(f"texts.{c}") for c in _TEXTS), "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def extend_customer_history(store: TableStore, snapshots: DataFrame) -> DataFrame:
    """Add the snapshot rows landed since the last change to the table ``customer_history``; returns it."""
    history = store.read("customer_history", schemas.CUSTOMER_HISTORY)
    mark = high_water_mark(history, "valid_from")
    fresh = snapshots if mark is None else snapshots.where(F.col("loaded_timestamp") >= F.lit(str(mark)).cast("timestamp_ntz"))
    touched = fresh.select(F.col("customer_id").alias("touched_id")).distinct()
    same = F.col("customer_id").eqNullSafe(F.col("touched_id"))
    known = history.join(touched, same, "left_semi").withColumnRenamed("valid_from", "loaded_timestamp")
    columns = ["customer_id", *_TEXTS, "loaded_timestamp"]
    extended = periods(known.select(*columns).unionByName(fresh.select(*columns)))
    return store.publish("customer_history", history.join(touched, same, "left_anti").unionByName(extended))
