"""NULL-safe arithmetic and equal-width bucketing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmart.functions._util import col


def _terms(cols):
    if len(cols) == 1 and isinstance(cols[0], (list, tuple)):
        cols = tuple(cols[0])
    if not cols:
        raise ValueError("at least one column is needed")
    return [F.coalesce(col(c), F.lit(0)) for c in cols]


def safe_add(*cols) -> Column:
    """Sum across columns with NULL counted as 0; all NULL gives 0."""
    return reduce(lambda a, b: a + b, _terms(cols))


def safe_subtract(*cols) -> Column:
    """The first column minus the others, NULL counted as 0 (NULL - NULL - 2 is -2)."""
    return reduce(lambda a, b: a - b, _terms(cols))


def safe_divide(numerator, denominator) -> Column:
    """True division (7 / 2 is 3.5) that gives NULL, not an error, for a zero denominator."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def width_bucket(expr, min_value, max_value, num_buckets) -> Column:
    """Equal-width bucket of ``expr`` over [min, max) in ``num_buckets`` buckets.

    Lower edges are inclusive; below the range gives 0, at or above the maximum
    gives ``num_buckets + 1``; NULL gives NULL.
    """
    def lit(v) -> Column:
        return v if isinstance(v, Column) else F.lit(v)

    return F.width_bucket(col(expr).cast("double"), lit(min_value).cast("double"),
                          lit(max_value).cast("double"), lit(num_buckets).cast("bigint")).cast("int")
