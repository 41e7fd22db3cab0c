"""Date keys, feed date parsing and boundary counts between instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmart.functions._util import col

# Feed date forms: the CSV feed writes 'yyyy-MM-dd', the XML feed 'yyyyMMdd';
# either may be followed by ' HH:mm:ss'.
_DATE_FORMS = {
    "yyyy-MM-dd": r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-5][0-9]))?\z",
    "yyyyMMdd": r"^([0-9]{4})([0-9]{2})([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-5][0-9]))?\z",
}


def parse_feed_date(text, form: str = "yyyy-MM-dd") -> Column:
    """Parse feed date text, optionally followed by ' HH:mm:ss', into TIMESTAMP_NTZ.

    NULL unless the text has exactly that shape and names a real date and time
    ('2023-02-30', '25:00:00' and second 60 are NULL). Independent of the session time zone.
    """
    pattern = _DATE_FORMS[form]
    text = col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    has_time = part(4) != F.lit("")
    zero = F.lit("0")
    return F.when(
        text.rlike(pattern),
        F.try_make_timestamp_ntz(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
            F.when(has_time, part(5)).otherwise(zero).cast("int"),
            F.when(has_time, part(6)).otherwise(zero).cast("int"),
            F.when(has_time, part(7)).otherwise(zero).cast("decimal(16,6)"),
        ),
    )


def date_key(d) -> Column:
    """The date as a yyyyMMdd integer; a time of day never changes it."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(key) -> Column:
    """The date of a yyyyMMdd integer."""
    return F.to_date(col(key).cast("string"), "yyyyMMdd")


def intervals_between(start, end, datepart: str) -> Column:
    """Number of ``datepart`` boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the unit before counting, so 31 January to
    1 February is one month and 23:59 to 00:01 is one day. Negative when
    ``end`` precedes ``start``.
    """
    start, end = col(start), col(end)
    unit = datepart.lower()
    if unit == "day":
        return F.date_diff(end.cast("date"), start.cast("date")).cast("bigint")
    if unit == "week":
        return (F.date_diff(F.date_trunc("week", end).cast("date"),
                            F.date_trunc("week", start).cast("date")) / 7).cast("bigint")
    if unit == "month":
        return ((F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))).cast("bigint")
    if unit == "quarter":
        return ((F.year(end) * 4 + F.quarter(end)) - (F.year(start) * 4 + F.quarter(start))).cast("bigint")
    if unit == "year":
        return (F.year(end) - F.year(start)).cast("bigint")
    if unit in ("hour", "minute", "second"):
        a = F.date_trunc(unit, start.cast("timestamp_ntz")).cast("timestamp_ntz")
        b = F.date_trunc(unit, end.cast("timestamp_ntz")).cast("timestamp_ntz")
        return F.timestamp_diff(unit.upper(), a, b).cast("bigint")
    raise ValueError(f"unsupported datepart: {datepart}")
