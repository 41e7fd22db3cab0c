"""Held sales, commission statements and persons; small rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal as D

from postmart import schemas
from postmart.jobs._common import landing_tables
from postmart.plans import persons, recovery, settlement, warehouse
from postmart.plans.tables import TableStore
from postmart.session import new_work_dir
from tests.conftest import rows

KEYS = recovery.HOLD_KEYS


def test_held_sales_load_once_their_members_arrive(spark, tiny):
    landing = landing_tables(spark, tiny)
    store = TableStore(spark, new_work_dir(spark, "recovery-test"))
    early = landing.before("2024-01-01 00:00:00")
    st = warehouse.stage(early, store)
    store.publish("fact_sales", warehouse.load_fact_sales(
        store.read("fact_sales", schemas.FACT_SALES), warehouse.staged_sales(early, st), "2024-01-01 00:00:00"))
    first = {tuple(r[:3]): r.missing_member for r in
             recovery.hold_unmatched_sales(store, early, st, "2024-01-01 00:00:00").collect()}

    st = warehouse.stage(landing, store)
    got = recovery.recover_held_sales(store, landing, st, "2024-07-02 00:00:00").collect()
    sales = {("direct" if r[1] == -1 else r[0][:2].replace("TC", "csv").replace("TX", "xml"), r[0], r[1]): tuple(r)
             for r in warehouse.staged_sales(landing, st).collect()}
    assert got and {(r.feed, r.transaction_id, r.sales_agent_key): (r.missing_member, tuple(r[2:])) for r in got} == {
        key: (reason, (*key[1:], *sales[key][2:])) for key, reason in first.items() if key in sales}
    held = {tuple(r[:3]) for r in store.read(recovery.HOLD).collect()}
    assert held == set(first) - set(sales)
    fact = {tuple(r) for r in store.read("fact_sales").select(*schemas.FACT_COLUMNS).collect()}
    assert {tuple(r[2:]) for r in got} <= fact
    assert recovery.recover_held_sales(store, landing, st, "2024-07-03 00:00:00").count() == 0


def test_a_held_sale_keeps_its_first_reason(spark, tiny):
    landing = landing_tables(spark, tiny).before("2023-06-01 00:00:00")
    store = TableStore(spark, new_work_dir(spark, "hold-test"))
    st = warehouse.stage(landing)
    once = rows(recovery.hold_unmatched_sales(store, landing, st, "2023-06-01 00:00:00"))
    assert once and rows(recovery.hold_unmatched_sales(store, landing, st, "2023-06-02 00:00:00")) == once


def test_dues_against_the_totals_of_every_month_end(spark):
    rng = random.Random(4)
    landed = []
    for number in range(400):
        at = dt.datetime(2023, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 150))
        landed.append(("f", number, rng.choice([1, 2, 9]), f"TC{rng.randrange(60)}", "Card", rng.choice(["PA1", "PA1", "PA7"]), 1,
                       rng.choice([None, D("10.00"), D("7.35"), D("-3.00")]), rng.choice(["CHweb", "web", "CHfax"]), "", "", "", "",
                       at.date(), at))
    products = spark.createDataFrame([("PA1", "Card", "Oslo", D("1.00"), 1, None)],
                                     "product_id string, name string, city string, price decimal(18,2), geography_key int, loaded_timestamp timestamp_ntz")
    channels = spark.createDataFrame([("CH2", "web", None)], schemas.CHANNEL_SNAPSHOTS)
    resellers = spark.createDataFrame([(1, "one", D("0.1100"), None), (2, "two", None, None), (3, "idle", D("0.2000"), None)],
                                      schemas.RESELLER_SNAPSHOTS)
    feed = spark.createDataFrame(landed, schemas.FEED_SALE)
    got = {(r[0], r[1]): tuple(r[2:]) for r in settlement.commission_statement([feed, feed.limit(0)], products, channels, resellers).collect()}

    def worth(agent, end):
        """(amount, commission) of each sale of a reseller as known before ``end``."""
        latest = {}
        for row in sorted((r for r in landed if r[2] == agent and r[14] < end), key=lambda r: (r[14], r[1])):
            latest[row[3]] = row
        found = {}
        for sale, r in latest.items():
            amount = r[7] if r[5] == "PA1" and r[8] != "CHfax" and r[7] is not None else D(0)
            cents = abs(amount) * D("0.11") + D("0.005")
            found[sale] = (amount, (cents.quantize(D("0.01"), "ROUND_DOWN")).copy_sign(amount) if agent == 1 else D(0))
        return found

    expected, starts = {}, [dt.datetime(2023, month, 1) for month in range(1, 7)]
    for agent in (1, 2):
        for start, end in zip(starts, starts[1:]):
            if any(r[2] == agent and start <= r[14] < end for r in landed):
                now, before = worth(agent, end), worth(agent, start)
                change = {s: tuple(a - b for a, b in zip(v, before.get(s, (0, 0)))) for s, v in now.items()}
                expected[agent, start.date()] = (sum(c[0] for c in change.values()), sum(c[1] for c in change.values()),
                                                 sum(c[1] for s, c in change.items() if s in before))
    assert got == expected and any(adjustment for _, _, adjustment in got.values())


def test_records_of_one_person(spark):
    customers = spark.createDataFrame([
        ("c", "Ana", "Li", "a@x"), ("b", " ana ", "LI", "A@X "), ("a", "Ána", "Li", "a@x"),       # accents count
        ("d", "Bo", "", "b@x"), ("e", "Bo", " ", "b@x"), ("f", None, "Li", "a@x"), ("g", None, "Li", "a@x"), ("h", "d", "d", "d")],
        "customer_key string, first_name string, last_name string, email string")
    sales = spark.createDataFrame([("c", 20240105, 2, D("4.00")), ("b", 20230201, 1, None), ("b", 20230301, 1, D("1.50")),
                                   ("d", 20230101, 1, None)],
                                  "customer_key string, bought_date_key int, qty int, total_amount decimal(18,2)")
    got = {r[0]: tuple(r[1:]) for r in persons.profiles(customers, sales).collect()}
    nothing = (1, 0, 0, D(0), None, None)
    assert got == {"b": (2, 3, 4, D("5.50"), dt.date(2023, 2, 1), dt.date(2024, 1, 5)), "a": nothing,
                   "d": (1, 1, 1, D(0), dt.date(2023, 1, 1), dt.date(2023, 1, 1)),
                   "e": nothing, "f": nothing, "g": nothing, "h": nothing}
    mapped = dict(map(tuple, persons.customer_persons(customers).collect()))
    assert mapped == {**{k: k for k in "abdefgh"}, "c": "b"}
