"""Sales held back until the members they name arrive.

A load drops the sales whose product, channel, customer or reseller is unknown, and
an incremental load never looks at them again. The table ``held_sales`` keeps their
keys with the member that was missing. After each load, the held sales are retried in
their latest landed version: those that resolve go into the fact table and leave the
hold. The fact is written first, so a run that stops in between only repeats the
same upsert when it is rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart import schemas
from postmart.operators.relational import broadcast_if_small
from postmart.plans import staging
from postmart.plans.tables import TableStore
from postmart.plans.warehouse import LandingTables, Staged, load_fact_months

HOLD = "held_sales"
HOLD_KEYS = ["feed", "transaction_id", "sales_agent_key"]

#: Held keys up to this many are sent to every task, so that landed rows are not shuffled to find them.
HELD_MAX_ROWS = 1_000_000


def hold_unmatched_sales(store: TableStore, landing: LandingTables, st: Staged, loaded_at: str) -> DataFrame:
    """Add the latest sales that the member joins drop to the hold; returns the new hold.

    A sale already held keeps the reason and the time of its first failure.
    """
    latest = st.direct_latest is not None and st.customers_latest is not None
    unmatched = staging.unmatched_sales(
        st.direct_latest if latest else landing.transactions, st.customers_latest if latest else landing.customers,
        st.csv_landed, st.xml_landed, st.products, st.channels, st.resellers, latest, st.lookups_checked,
        st.feeds_latest, st.unknown_customers)
    held = store.read(HOLD, schemas.HELD_SALES)
    fresh = unmatched.select(*HOLD_KEYS, F.col("reason").alias("missing_member"),
                             F.lit(loaded_at).cast("timestamp_ntz").alias("held_since"))
    return store.publish(HOLD, held.unionByName(fresh.join(held.select(*HOLD_KEYS), HOLD_KEYS, "left_anti")))


def resolve_held_sales(held: DataFrame, landing: LandingTables, st: Staged) -> DataFrame:
    """The held sales that resolve against the staged members: feed, missing_member and the fact columns.

    Only the landed rows of held sales are resolved.
    """
    keys = broadcast_if_small(held.select("feed", F.col("transaction_id").alias("held_id"), "sales_agent_key"), HELD_MAX_ROWS)

    def rows(landed: DataFrame, feed: str, agent) -> DataFrame:
        same = (F.col("feed") == feed) & (landed["transaction_id"].cast("string") == F.col("held_id")) \
            & (agent == F.col("sales_agent_key"))
        return landed.join(keys, same, "left_semi")

    latest = st.direct_latest is not None and st.customers_latest is not None
    direct = rows(st.direct_latest if latest else landing.transactions, "direct", F.lit(staging.DIRECT_AGENT))
    found = [staging.resolve_direct_sales(direct, st.products, st.channels, st.customers_latest if latest else landing.customers,
                                          latest_inputs=latest, lookups_checked=st.lookups_checked).withColumn("feed", F.lit("direct"))]
    for feed, landed in (("csv", st.csv_landed), ("xml", st.xml_landed)):
        found.append(staging.resolve_feed_sales(rows(landed, feed, landed["reseller_id"]), st.products, st.channels, st.resellers,
                                                lookups_checked=st.lookups_checked).withColumn("feed", F.lit(feed)))
    return (staging.union_sales(*found).join(held.select(*HOLD_KEYS, "missing_member"), HOLD_KEYS)
            .select("feed", "missing_member", *schemas.FACT_COLUMNS))


def recover_held_sales(store: TableStore, landing: LandingTables, st: Staged, loaded_at: str) -> DataFrame:
    """Retry every held sale, load those that now resolve into ``fact_sales``, and release them.

    Returns the recovered sales, also kept as the next version of ``recovered_sales``.
    """
    held = store.read(HOLD, schemas.HELD_SALES)
    recovered = store.publish("recovered_sales", resolve_held_sales(held, landing, st))
    load_fact_months(store, recovered, loaded_at)
    store.publish(HOLD, held.join(recovered.select(*HOLD_KEYS), HOLD_KEYS, "left_anti"))
    return recovered
