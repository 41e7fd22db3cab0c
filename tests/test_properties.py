"""Column functions and the latest-version operator against brute-force Python
versions, on rows generated with odd values (NULLs, blanks, repeats, ties)."""

import datetime as dt
import hashlib
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postmart import functions as fn
from postmart.operators.relational import latest_per_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.one_of(st.none(), st.text(alphabet="aZ 0-9_&é?/=:.#-", max_size=12))


def py_slug(s):
    if s is None:
        return ""
    s = re.sub(r"[ -]+", "_", s.lower())
    s = re.sub(r"[^a-z0-9_]", "", s)
    return "_" + s if s[:1].isdigit() else s


def py_host(u):
    if u is None:
        return None
    for scheme in ("android-app://", "http://", "https://"):
        u = u.replace(scheme, "")
    return u.split("/")[0].split("?")[0]


def py_path(u):
    if u is None:
        return None
    for scheme in ("http://", "https://"):
        u = u.replace(scheme, "")
    if "/" in u:
        return u[u.index("/") + 1:].split("?")[0]
    return "" if "?" in u else u


def py_param(u, name):
    if u is None:
        return None
    parts = u.split(name + "=")
    value = parts[1].split("&")[0] if len(parts) > 1 else ""
    return value or None


@SETTINGS
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=30))
def test_text_functions(spark, data):
    df = spark.createDataFrame(data, "a string, b string, c string")
    out = df.select(fn.surrogate_key("a", "b", "c").alias("k"), fn.slugify("a").alias("s"),
                    fn.url_host("b").alias("h"), fn.url_path("b").alias("p"),
                    fn.url_parameter("c", "q").alias("q")).collect()
    for (a, b, c), r in zip(data, out):
        joined = "-".join(x if x is not None else "" for x in (a, b, c))
        assert r.k == hashlib.md5(joined.encode("utf-8")).hexdigest()
        assert r.s == py_slug(a)
        assert r.h == py_host(b) and r.p == py_path(b)
        assert r.q == py_param(c, "q")


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.decimals(min_value=-50, max_value=150, places=2)), min_size=1,
                max_size=30))
def test_width_bucket_and_safe_math(spark, amounts):
    df = spark.createDataFrame([(a, a) for a in amounts], "x decimal(18,2), y decimal(18,2)")
    out = df.select(fn.width_bucket("x", 0, 100, 10).alias("b"), fn.safe_add("x", "y").alias("s"),
                    fn.safe_divide("x", "y").alias("d")).collect()
    for a, r in zip(amounts, out):
        if a is None:
            assert r.b is None and r.s == 0 and r.d is None
            continue
        expected = 0 if a < 0 else 11 if a >= 100 else int(a // 10) + 1
        assert r.b == expected
        assert r.s == 2 * a
        assert r.d == (None if a == 0 else 1.0)


ROW = st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
                st.one_of(st.none(), st.integers(0, 3)))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_latest_per_key_against_sorting(spark, data):
    base = dt.datetime(2023, 1, 1)
    rows = [(k, v, None if t is None else base + dt.timedelta(days=t)) for k, v, t in data]
    df = spark.createDataFrame(rows, "k string, v string, loaded_timestamp timestamp_ntz")
    got = {r.k: (r.v, r.loaded_timestamp) for r in latest_per_key(df.repartition(3), "k").collect()}

    def order(r):   # greatest time first with NULL last, then greatest value with NULL last
        return (r[2] is not None, r[2] or base, r[1] is not None, r[1] or "")

    expected = {}
    for r in rows:
        if r[0] not in expected or order(r) > order(expected[r[0]]):
            expected[r[0]] = r
    assert got == {k: (r[1], r[2]) for k, r in expected.items()}


@SETTINGS
@given(st.lists(st.tuples(st.dates(dt.date(2020, 1, 1), dt.date(2025, 12, 31)),
                          st.dates(dt.date(2020, 1, 1), dt.date(2025, 12, 31))), min_size=1, max_size=20))
def test_date_key_and_intervals(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    out = df.select(fn.date_key("a").alias("k"), fn.intervals_between("a", "b", "day").alias("d"),
                    fn.intervals_between("a", "b", "month").alias("m"),
                    fn.parse_feed_date(F.date_format("a", "yyyyMMdd"), "yyyyMMdd").cast("date").alias("p")).collect()
    for (a, b), r in zip(pairs, out):
        assert r.k == a.year * 10000 + a.month * 100 + a.day
        assert r.d == (b - a).days
        assert r.m == (b.year * 12 + b.month) - (a.year * 12 + a.month)
        assert r.p == a


NB_ROW = st.tuples(st.sampled_from(["hot", "hot", "hot", "a", None]), st.one_of(st.none(), st.integers(0, 50)),
                   st.integers(0, 3))


@SETTINGS
@given(st.lists(NB_ROW, min_size=1, max_size=60))
def test_neighbours_against_sorting(spark, data):
    from postmart.operators.quality import neighbours
    df = spark.createDataFrame(data, "g string, v int, t int")
    for direction in ("previous", "next"):
        got = neighbours(df.repartition(4), ["g"], ["v"], ["v", "t"], direction, ranges=4).collect()

        def key(r):   # ascending with NULL last, remaining column breaking ties
            return (r[1] is None, r[1] or 0, r[2])

        expected = {}
        for g in {r[0] for r in data}:
            group = sorted([r for r in data if r[0] == g], key=key)
            for i, r in enumerate(group):
                j = i - 1 if direction == "previous" else i + 1
                other = group[j] if 0 <= j < len(group) else None
                expected.setdefault(r, []).append((other[1], other[2], True) if other else (None, None, False))
        observed = {}
        for r in got:
            observed.setdefault((r.g, r.v, r.t), []).append(
                (r[f"_{direction}_v"], r[f"_{direction}_t"], r[f"_has_{direction}"]))
        assert {k: sorted(v, key=str) for k, v in observed.items()} == \
            {k: sorted(v, key=str) for k, v in expected.items()}


DEDUP_ROW = st.tuples(st.sampled_from(["hot", "hot", "x"]), st.one_of(st.none(), st.integers(0, 5)),
                      st.one_of(st.none(), st.dates(dt.date(2023, 1, 1), dt.date(2023, 1, 5))),
                      st.sampled_from(["a", "b"]))


@SETTINGS
@given(st.lists(DEDUP_ROW, min_size=1, max_size=40))
def test_deduplicate_mixed_directions_against_sorting(spark, data):
    from postmart.operators.relational import deduplicate
    df = spark.createDataFrame(data, "k string, n int, d date, s string")
    got = {r.k: tuple(r) for r in deduplicate(df.repartition(3), "k", ["n desc", "d asc"]).collect()}

    def key(r):   # n descending NULL last, then d ascending NULL first, then s descending
        return (r[1] is not None, r[1] if r[1] is not None else 0,
                r[2] is None, -(r[2].toordinal()) if r[2] else 0, r[3])

    expected = {}
    for r in data:
        if r[0] not in expected or key(r) > key(expected[r[0]]):
            expected[r[0]] = r
    assert got == expected
