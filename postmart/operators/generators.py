"""Table generators: integer series, date spines and the calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.functions.dates import date_key


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive; a bound <= 0 is an error."""
    if upper_bound is None or upper_bound <= 0:
        raise ValueError("generate_series needs a positive upper bound")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def _boundaries(datepart: str, start: dt.datetime, end: dt.datetime) -> int:
    """Boundaries of ``datepart`` crossed from start to end (both truncated to the unit)."""
    if datepart == "day":
        return (end.date() - start.date()).days
    if datepart == "week":
        s = start.date() - dt.timedelta(days=start.weekday())
        e = end.date() - dt.timedelta(days=end.weekday())
        return (e - s).days // 7
    if datepart == "month":
        return (end.year * 12 + end.month) - (start.year * 12 + start.month)
    if datepart == "quarter":
        return (end.year * 4 + (end.month - 1) // 3) - (start.year * 4 + (start.month - 1) // 3)
    if datepart == "year":
        return end.year - start.year
    seconds = {"hour": 3600, "minute": 60, "second": 1}[datepart]
    epoch = dt.datetime(1970, 1, 1)
    return int((end - epoch).total_seconds() // seconds) - int((start - epoch).total_seconds() // seconds)


def date_spine(spark: SparkSession, datepart: str, start, end) -> DataFrame:
    """Column ``date_<datepart>``: start + i units for each i below the number of
    boundaries between start and end. Start included, end excluded; an empty
    range is an error. Day spines are dates, finer or coarser units timestamps."""
    part = datepart.lower()
    s, e = _as_datetime(start), _as_datetime(end)
    n = _boundaries(part, s, e)
    if n <= 0:
        raise ValueError(f"empty date spine from {start} to {end}")
    name = f"date_{part}"
    base = F.lit(s.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    ids = spark.range(n)
    if part == "day":
        return ids.select(F.date_add(base.cast("date"), F.col("id").cast("int")).alias(name))
    unit = {"week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR", "hour": "HOUR",
            "minute": "MINUTE", "second": "SECOND"}[part]
    return ids.select(F.timestamp_add(unit, F.col("id"), base).alias(name))


# English ordinal suffixes of a day of month: 1st, 2nd, 3rd, 4th ... 11th, 12th, 13th ... 21st.
def _day_suffix(day):
    last_two = day % 100
    last = day % 10
    suffix = (F.when(last_two.isin(11, 12, 13), "th").when(last == 1, "st").when(last == 2, "nd")
              .when(last == 3, "rd").otherwise("th"))
    return F.concat(day.cast("string"), suffix)


def calendar_columns(d) -> list:
    """The 29 columns of the date dimension for date column ``d``."""
    dow = F.dayofweek(d)
    iso_dow = ((dow + 5) % 7 + 1)  # Monday 1 .. Sunday 7
    day = F.dayofmonth(d)
    q_start = F.trunc(d, "quarter")
    iso_year = F.extract(F.lit("YEAROFWEEK"), d)
    return [
        date_key(d).alias("date_key"),
        d.alias("date_actual"),
        (F.unix_date(d).cast("bigint") * 86400).alias("epoch"),
        _day_suffix(day).alias("day_suffix"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        iso_dow.cast("int").alias("day_of_week"),
        day.cast("int").alias("day_of_month"),
        (F.date_diff(d, q_start) + 1).cast("int").alias("day_of_quarter"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        (F.floor((day - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.format_string("%d-W%02d-%d", iso_year, F.weekofyear(d), iso_dow).alias("week_of_year_iso"),
        F.month(d).cast("int").alias("month_actual"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        F.quarter(d).cast("int").alias("quarter_actual"),
        F.element_at(F.array(*[F.lit(x) for x in ("First", "Second", "Third", "Fourth")]),
                     F.quarter(d)).alias("quarter_name"),
        iso_year.cast("int").alias("year_actual"),
        F.date_sub(d, (iso_dow - 1).cast("int")).alias("first_day_of_week"),
        F.date_add(d, (7 - iso_dow).cast("int")).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        q_start.alias("first_day_of_quarter"),
        F.date_sub(F.add_months(q_start, 3), 1).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.date_format(d, "MMddyyyy").alias("mmddyyyy"),
        (iso_dow >= 6).alias("weekend_indr"),
    ]


def calendar(spark: SparkSession, start: str = "1970-01-01", days: int = 29220) -> DataFrame:
    """One row per day from ``start`` for ``days`` days (by default through 2049-12-31)."""
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(days).select(*calendar_columns(d))
