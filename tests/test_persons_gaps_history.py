"""Cohorts, baskets, gaps in numbering and histories against plain Python; all rows are made up for the tests."""

import datetime as dt
import itertools
import random
from decimal import Decimal as D

import pytest

from postmart import schemas
from postmart.plans import gaps, history, persons
from postmart.plans.tables import TableStore
from postmart.session import new_work_dir
from tests.conftest import rows


@pytest.fixture(scope="module")
def shop(spark):
    """Customers c0 to c39, of whom c<n> and c<n + 30> are one person, and their sales."""
    rng = random.Random(8)
    people = [(f"c{n}", f"n{n % 30}", "x", "y") for n in range(40)]
    sold = [(f"c{rng.randrange(40)}", f"P{rng.randrange(9)}", int(f"2023{rng.choice([1, 2, 2, 5, 6]):02d}{rng.randrange(1, 28):02d}"),
             rng.choice([None, D("1.25"), D("3.00")])) for _ in range(150)]
    sold += sold[:5]
    customers = spark.createDataFrame(people, "customer_key string, first_name string, last_name string, email string")
    sales = spark.createDataFrame(sold, "customer_key string, product_key string, bought_date_key int, total_amount decimal(18,2)")
    return customers, sales, [(int(c[1:]) % 30, *rest) for c, *rest in sold]


def test_cohorts(shop):
    customers, sales, sold = shop
    month = {person: min(key // 100 for p, _, key, _ in sold if p == person) for person, *_ in sold}
    expected = []
    for cohort in set(month.values()):
        members = {p for p in month if month[p] == cohort}
        for now in range(cohort, 202307):
            found = [(p, amount) for p, _, key, amount in sold if p in members and key // 100 == now]
            expected.append((dt.date(2023, cohort % 100, 1), dt.date(2023, now % 100, 1), len(members), len({p for p, _ in found}),
                             sum((a for _, a in found if a), D("0.00"))))
    assert rows(persons.retention(customers, sales)) == sorted(expected)
    assert persons.retention(customers, sales.limit(0)).count() == 0


def test_products_of_the_same_persons(spark, shop):
    customers, sales, sold = shop
    names = {f"P{n}": f"name {n % 7}" for n in range(9)}                       # two names stand for two products each
    products = spark.createDataFrame(list(names.items()), "product_key string, product_name string")
    buyers = {}
    for person, product, *_ in sold:
        buyers.setdefault(names[product], set()).add(person)
    everyone = len({p for p, *_ in sold})
    expected = [(a, b, len(buyers[a]), len(buyers[b]), n, n * everyone / (len(buyers[a]) * len(buyers[b])))
                for a, b in itertools.combinations(sorted(buyers), 2) if (n := len(buyers[a] & buyers[b]))]
    assert [(*r[:5], pytest.approx(r[5])) for r in rows(persons.bought_together(customers, sales, products))] == expected


def test_gaps_in_every_series(spark):
    rng = random.Random(5)
    landed = {1: {n for n in range(400) if rng.random() < 0.8}, 2: {3}, 3: set()}
    known = {1: {405}, 2: {0, 3}, 3: {1}}
    day = dt.date(2023, 1, 1)
    feed = [("f", 1, agent, f"TC{n}", None, None, 1, None, None, None, None, None, None, day + dt.timedelta(n), dt.datetime(2023, 1, 1))
            for agent, numbers in landed.items() for n in numbers]
    feed += [("f", 9, 2, i, *feed[0][4:]) for i in ("TC07", "TX9", "TC", "tc5", "TC5 ", "TC5\n", "TC1" + "0" * 18)]
    feed += [("f", 2, 2, "TC3", *feed[0][4:13], day, dt.datetime(2023, 2, 1))]             # a later version with another date
    offices = spark.createDataFrame([(agent, f"TC{n}", None) for agent, numbers in known.items() for n in numbers] + [(2, "TX0", "x")],
                                    schemas.SALE_OFFICES)
    csv = spark.createDataFrame(feed, schemas.FEED_SALE)
    expected = [(2, "TX0", "TX0", 1, None, None)]
    for agent, numbers in landed.items():
        gap = []
        for n in range(max(numbers | known[agent]) + 2):
            if n not in numbers and n <= max(numbers | known[agent]):
                gap.append(n)
            elif gap:
                dates = [(day if agent == 2 else day + dt.timedelta(k)) if k in numbers else None for k in (gap[0] - 1, n)]
                expected.append((agent, f"TC{gap[0]}", f"TC{gap[-1]}", len(gap), *dates))
                gap = []
    got = gaps.missing_sales(gaps.landed_numbers({"csv": csv, "xml": csv.limit(0)}), offices)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected)) and len(expected) > 40


def test_histories_in_one_load_or_many(spark):
    rng = random.Random(6)
    night = dt.datetime(2023, 1, 1, 2)
    landed = [(f"A{rng.randrange(12)}", rng.choice(["Ann", "ann", None]), "L", rng.choice(["", None, "e"]), night + dt.timedelta(rng.randrange(20)))
              for _ in range(200)]
    expected = []
    for customer in {r[0] for r in landed}:
        found = []
        for at in sorted({r[4] for r in landed if r[0] == customer}):
            texts = max((r[1:4] for r in landed if r[0] == customer and r[4] == at), key=lambda t: [(v is not None, v) for v in t])
            if not found or found[-1][1:4] != texts:
                found.append((customer, *texts, at))
        ends = [f[4] for f in found[1:]] + [None]
        expected += [(*f, end, end is None) for f, end in zip(found, ends)]
    snapshots = spark.createDataFrame(landed, schemas.CUSTOMER_SNAPSHOTS)
    once = history.extend_customer_history(TableStore(spark, new_work_dir(spark, "once")), snapshots)
    store = TableStore(spark, new_work_dir(spark, "often"))
    for days in (0, 5, 6, 19, 19):
        often = history.extend_customer_history(store, snapshots.where(snapshots.loaded_timestamp <= night + dt.timedelta(days)))
    assert rows(once) == rows(often) == sorted(expected, key=lambda t: tuple((v is None, str(v)) for v in t))
