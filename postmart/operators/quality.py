"""Data checks. Each returns its violations; no rows means the check passed.

A predicate that evaluates to NULL is not a violation unless stated. ``by``
groups a check; every grouped check is a partial aggregate (one pass, map-side
combine), never a sort of the whole table in one task, except the ordered
checks (ranges and sequences), which sort within each partition key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def _names(cols) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def _expr(e) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def amount_is_positive(fact: DataFrame, column: str = "total_amount") -> DataFrame:
    """Sales whose amount is zero or negative (zero fails; NULL does not)."""
    return fact.where(F.col(column) <= 0)


def equality(a: DataFrame, b: DataFrame, compare_columns=None, exclude_columns=None,
             precision: int | None = None) -> DataFrame:
    """Rows of ``a`` missing from ``b`` (which_diff 'a_minus_b') and of ``b`` missing
    from ``a`` ('b_minus_a'), as sets: duplicates are ignored, NULL equals NULL.
    ``precision`` rounds float and decimal columns (0 means no rounding)."""
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    cols = _names(compare_columns) or [c for c in a.columns if c.lower() not in
                                       {x.lower() for x in _names(exclude_columns)}]
    if not compare_columns and {c.lower() for c in a.columns} != {c.lower() for c in b.columns}:
        raise ValueError("the two relations have different columns")

    def shape(df):
        out = []
        for c in cols:
            col = F.col(c)
            if precision and isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
                col = F.round(col, precision)
            out.append(col.alias(c))
        return df.select(*out)

    sa, sb = shape(a), shape(b)
    return (sa.subtract(sb).select(F.lit("a_minus_b").alias("which_diff"), *cols)
            .unionByName(sb.subtract(sa).select(F.lit("b_minus_a").alias("which_diff"), *cols)))


def _group_counts(df: DataFrame, by, name: str) -> DataFrame:
    keys = _names(by)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _compare_counts(a: DataFrame, b: DataFrame, by, strict: bool) -> DataFrame:
    keys = _names(by)
    ca, cb = _group_counts(a, keys, "count_a"), _group_counts(b, keys, "count_b")
    if not keys:
        one = F.lit(0).alias("_one")
        return ca.select("*", one).join(cb.select("*", one), "_one", "full_outer").drop("_one")
    if strict:
        cond = reduce(lambda x, y: x & y, [ca[k].eqNullSafe(cb[k]) for k in keys])
        j = ca.join(cb, cond, "full_outer")
        return j.select(*[F.coalesce(ca[k], cb[k]).alias(k) for k in keys],
                        F.coalesce("count_a", F.lit(0)).alias("count_a"),
                        F.coalesce("count_b", F.lit(0)).alias("count_b"))
    return ca.join(cb, keys, "inner")


def equal_rowcount(a: DataFrame, b: DataFrame, by=(), strict: bool = False) -> DataFrame:
    """Groups whose row counts differ, with ``count_a``, ``count_b`` and ``diff_count``.

    By default a group present on one side only, or with a NULL key, passes;
    ``strict`` matches keys NULL-safely and counts a missing group as 0.
    """
    j = _compare_counts(a, b, by, strict)
    return (j.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))
            .where(F.col("diff_count") != 0))


def fewer_rows_than(a: DataFrame, b: DataFrame, by=(), strict: bool = False) -> DataFrame:
    """Groups where ``a`` does not have strictly fewer rows than ``b``;
    ``row_count_delta`` is the excess, or 1 on a tie."""
    j = _compare_counts(a, b, by, strict)
    delta = F.when(F.col("count_a") == F.col("count_b"), F.lit(1)).otherwise(F.col("count_a") - F.col("count_b"))
    return j.where(F.col("count_a") >= F.col("count_b")).withColumn("row_count_delta", delta.cast("bigint"))


def expression_is_true(df: DataFrame, expression, column: str | None = None) -> DataFrame:
    """Whole rows where the expression is false (NULL is not a violation). With
    ``column`` the expression is a suffix such as '>= 0'."""
    e = F.expr(f"`{column}` {expression}") if column else _expr(expression)
    return df.where(~e)


def recency(df: DataFrame, field: str, datepart: str, interval: int, now: str,
            ignore_time_component: bool = False, by=()) -> DataFrame:
    """Groups whose latest ``field`` is before ``now`` minus the interval, with
    ``most_recent`` and ``threshold``. An empty table passes."""
    keys = _names(by)
    value = F.col(field).cast("timestamp_ntz")
    if ignore_time_component:
        value = F.col(field).cast("date").cast("timestamp_ntz")
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), F.lit(now).cast("timestamp_ntz"))
    if ignore_time_component:
        threshold = threshold.cast("date").cast("timestamp_ntz")
    latest = df.groupBy(*keys).agg(F.max(value).alias("most_recent"))
    return (latest.withColumn("threshold", threshold)
            .where(F.col("most_recent") < F.col("threshold")))


def at_least_one(df: DataFrame, column: str, by=()) -> DataFrame:
    """Groups in which ``column`` has no non-NULL value, with their row count ``lines``.
    Ungrouped, an empty table fails."""
    keys = _names(by)
    if not keys:
        # One row is enough to pass: probe with a limit before counting anything.
        if df.where(F.col(column).isNotNull()).limit(1).count() > 0:
            return df.sparkSession.createDataFrame([], "lines bigint")
        return df.agg(F.count(F.lit(1)).alias("lines"))
    return (df.groupBy(*keys).agg(F.count(F.col(column)).alias("filled"), F.count(F.lit(1)).alias("lines"))
            .where("filled = 0").drop("filled"))


def not_constant(df: DataFrame, column: str, by=()) -> DataFrame:
    """Groups whose ``column`` holds exactly one distinct non-NULL value (that value is
    returned). All-NULL groups pass. Uses min = max, a partial aggregate."""
    keys = _names(by)
    g = df.groupBy(*keys).agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    return g.where(F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi"))) \
        .select(*keys, F.col("_lo").alias(column))


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is '' (after trimming spaces, not tabs, by default)."""
    value = F.btrim(F.col(column), F.lit(" ")) if trim_whitespace else F.col(column)
    return df.where(value == "")


def cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """(value, num_rows) pairs found on one side only, tagged 'a' or 'b'."""
    ca = a.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    cb = b.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return (ca.subtract(cb).select(F.lit("a").alias("side"), "value", "num_rows")
            .unionByName(cb.subtract(ca).select(F.lit("b").alias("side"), "value", "num_rows")))


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0, by=()) -> DataFrame:
    """Groups whose non-NULL share of ``column`` lies outside [at_least, at_most]."""
    keys = _names(by)
    share = F.try_divide(F.count(F.col(column)).cast("double"), F.count(F.lit(1)).cast("double"))
    g = df.groupBy(*keys).agg(share.alias("not_null_proportion"))
    p = F.col("not_null_proportion")
    return g.where((p < F.lit(at_least)) | (p > F.lit(at_most)))


def relationships_where(child: DataFrame, column: str, parent: DataFrame, field: str,
                        from_condition=None, to_condition=None) -> DataFrame:
    """Child rows whose non-NULL key has no parent, each side filtered first."""
    c = child.where(_expr(from_condition)) if from_condition is not None else child
    p = parent.where(_expr(to_condition)) if to_condition is not None else parent
    keys = p.select(F.col(field).alias("_parent_key"))
    return (c.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by=None, gaps: str = "allowed",
                              zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges, sorted by (lower, upper) within each partition, that break
    ``lower < upper`` (``<=`` when zero length is allowed) or ``upper OP next lower``
    (OP ``<=`` for gaps 'allowed', ``=`` for 'not_allowed', ``<`` for 'required').
    NULL bounds fail; the last range of a partition skips the second rule.

    The next range is found by :func:`neighbours`, so a partition holding most of
    the rows is still sorted by many tasks.
    """
    keys = _names(partition_by)
    nb = neighbours(df, keys, [lower, upper], [lower], "next")
    nxt = F.col(f"_next_{lower}")
    is_last = ~F.col("_has_next")
    lo, hi = F.col(lower), F.col(upper)
    own = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    rel = {"allowed": hi <= nxt, "not_allowed": hi == nxt, "required": hi < nxt}[gaps]
    ok = F.coalesce(own, F.lit(False)) & (is_last | F.coalesce(rel, F.lit(False)))
    return nb.withColumn("_ok", ok).where(~F.col("_ok")).select(*df.columns)


def sequential_values(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                      by=()) -> DataFrame:
    """Values that are not the previous value plus the step (numeric, or a ``datepart``
    step for dates and times), with ``previous_<column>``. The first value of each
    group passes. The predecessor comes from :func:`neighbours`, so neither the
    whole table nor one large group is sorted in a single task."""
    keys = _names(by)
    prev_name = f"previous_{column}"
    nb = neighbours(df, keys, [column], [column], "previous")
    out = nb.select(*df.columns, F.col(f"_previous_{column}").alias(prev_name))
    expected = (F.col(prev_name) + F.lit(interval)) if datepart is None else \
        F.timestamp_add(datepart.upper(), F.lit(interval), F.col(prev_name))
    return out.where(F.col(prev_name).isNotNull() & ~(F.col(column) == expected))


# Value ranges per group used to spread an ordered scan over many tasks.
NEIGHBOUR_RANGES = 64


def _ordinal(c: Column, dtype: T.DataType):
    """A double that grows with ``c`` (None when the type has no such projection)."""
    if isinstance(dtype, T.NumericType):
        return c.cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz")).cast("double")
    return None


def neighbours(df: DataFrame, keys, order, values, direction: str, ranges: int = NEIGHBOUR_RANGES) -> DataFrame:
    """Add, for each row, the ``values`` of the previous or next row of its group
    (``keys``) in ``order`` (ascending, NULL last; remaining columns break ties), as
    ``_previous_<v>`` / ``_next_<v>``, and ``_has_previous`` / ``_has_next``.

    Rows are cut into ranges of the first order column (approximate quantiles,
    one small driver-side list); a window runs within each (group, range), and a
    range's edge row is carried to the neighbouring range through a small
    per-(group, range) table. No group, however large, is sorted in one task.
    """
    keys = _names(keys)
    order = _names(order)
    values = _names(values)
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    rest = [c for c in df.columns if c not in keys and c not in order]
    sort_cols = order + rest
    first = order[0]
    ordc = _ordinal(F.col(first), df.schema[first].dataType)
    if ordc is None:
        bucket = F.lit(0)
    else:
        probe = df.select(ordc.alias("_o")).where(F.col("_o").isNotNull())
        edges = sorted(set(q for q in probe.approxQuantile("_o", [i / ranges for i in range(1, ranges)], 0.001)
                           if q is not None))
        bucket = F.lit(0)
        for i, edge in enumerate(edges):
            bucket = F.when(ordc > F.lit(edge), F.lit(i + 1)).otherwise(bucket)
        bucket = F.when(F.col(first).isNull(), F.lit(len(edges) + 1)).otherwise(bucket)
    b = df.withColumn("_range", bucket)
    w = Window.partitionBy(*keys, "_range").orderBy(*[F.col(c).asc_nulls_last() for c in sort_cols])
    step = F.lag if direction == "previous" else F.lead
    local = b
    for v in values:
        local = local.withColumn(f"_local_{v}", step(F.col(v)).over(w))
    local = local.withColumn("_at_edge", step(F.lit(1)).over(w).isNull())
    # The edge row of each (group, range): last for 'previous', first for 'next'.
    pairs = []
    for c in sort_cols:
        pairs += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    edge_row = (F.max if direction == "previous" else F.min)(F.struct(*pairs)).alias("_edge")
    edges_df = b.groupBy(*keys, "_range").agg(edge_row)
    wr = Window.partitionBy(*keys).orderBy("_range")
    carried = edges_df.select(
        *keys, "_range",
        *[(F.lag if direction == "previous" else F.lead)(F.col(f"_edge._v_{v}")).over(wr).alias(f"_carry_{v}")
          for v in values],
        (F.lag if direction == "previous" else F.lead)(F.lit(1)).over(wr).isNotNull().alias("_carried"))
    cond = [F.col(f"_c_{k}").eqNullSafe(F.col(k)) for k in keys] + [F.col("_c_range") == F.col("_range")]
    carried = carried.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("_range").alias("_c_range"),
                             *[F.col(f"_carry_{v}") for v in values], "_carried")
    joined = local.join(carried, reduce(lambda x, y: x & y, cond), "left")
    name = "previous" if direction == "previous" else "next"
    out = joined
    for v in values:
        out = out.withColumn(f"_{name}_{v}",
                             F.when(F.col("_at_edge"), F.col(f"_carry_{v}")).otherwise(F.col(f"_local_{v}")))
    has = F.when(F.col("_at_edge"), F.coalesce(F.col("_carried"), F.lit(False))).otherwise(F.lit(True))
    out = out.withColumn(f"_has_{name}", has)
    return out.select(*df.columns, *[f"_{name}_{v}" for v in values], f"_has_{name}")


def unique_combination(df: DataFrame, columns) -> DataFrame:
    """Combinations of ``columns`` that occur more than once, with their count ``n``.
    NULLs group together."""
    cols = _names(columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True
                   ) -> DataFrame:
    """Rows outside the optional bounds (which may be expressions). NULL does not fail."""
    c = F.col(column)
    ok = F.lit(True)
    if min_value is not None:
        lo = _expr(min_value) if isinstance(min_value, (str, Column)) else F.lit(min_value)
        ok = ok & ((c >= lo) if inclusive else (c > lo))
    if max_value is not None:
        hi = _expr(max_value) if isinstance(max_value, (str, Column)) else F.lit(max_value)
        ok = ok & ((c <= hi) if inclusive else (c < hi))
    return df.where(~ok)


def not_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """The distinct forbidden values present (exact comparison)."""
    return df.where(F.col(column).isin(list(values))).select(F.col(column).alias("value")).distinct()


def column_constraints(df: DataFrame, column: str, not_null: bool = False, unique: bool = False,
                       accepted_values=None) -> DataFrame:
    """(constraint_name, value, n): the NULL count, repeated non-NULL values and values
    off the accepted list, from one grouped count of the column."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    vtype = df.schema[column].dataType
    parts = []
    if not_null:
        parts.append(counts.where(F.col("value").isNull())
                     .select(F.lit("not_null").alias("constraint_name"), F.lit(None).cast(vtype).alias("value"), "n"))
    if unique:
        parts.append(counts.where(F.col("value").isNotNull() & (F.col("n") > 1))
                     .select(F.lit("unique").alias("constraint_name"), "value", "n"))
    if accepted_values is not None:
        parts.append(counts.where(F.col("value").isNotNull() & ~F.col("value").isin(list(accepted_values)))
                     .select(F.lit("accepted_values").alias("constraint_name"), "value", "n"))
    if not parts:
        return counts.limit(0).select(F.lit("").alias("constraint_name"), "value", "n")
    return reduce(lambda a, b: a.unionByName(b), parts)


@dataclass
class Check:
    """One data check for a report: its violations and how they are judged.

    ``severity`` is 'error' or 'warn'. A check errors when its failure count meets
    ``error_if`` (for error checks), warns when it meets ``warn_if``, and passes
    otherwise; thresholds are comparisons such as '!= 0', '> 10' or '< 1'.
    ``where`` filters the violating rows before counting.
    """

    name: str
    violations: DataFrame
    severity: str = "error"
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    where: object = None


def failure_count(violations: DataFrame) -> Column:
    """The failure count of a violations frame: summed differences for row-count
    comparisons, rows plus the imbalance between the sides for set equality, and
    the number of rows otherwise."""
    cols = set(violations.columns)
    if "diff_count" in cols:
        return F.coalesce(F.sum("diff_count"), F.lit(0))
    if "row_count_delta" in cols:
        return F.coalesce(F.sum("row_count_delta"), F.lit(0))
    if "which_diff" in cols:
        a = F.sum(F.when(F.col("which_diff") == "a_minus_b", 1).otherwise(0))
        b = F.sum(F.when(F.col("which_diff") == "b_minus_a", 1).otherwise(0))
        return F.count(F.lit(1)) + F.coalesce(F.abs(a - b), F.lit(0))
    return F.count(F.lit(1))


def _meets(threshold: str) -> Column:
    return F.expr(f"failures {threshold}")


def quality_report(checks) -> DataFrame:
    """One row per check: ``check_name``, ``failures`` and ``status`` ('pass', 'warn'
    or 'error'). Each count is one aggregate over that check's violations; the
    report never raises on failures, so a load it follows is never stopped."""
    if isinstance(checks, dict):
        checks = [Check(name, df) for name, df in checks.items()]
    rows = []
    for c in checks:
        v = c.violations.where(_expr(c.where)) if c.where is not None else c.violations
        counted = v.agg(failure_count(v).cast("bigint").alias("failures"))
        if c.severity == "error":
            status = F.when(_meets(c.error_if), "error").when(_meets(c.warn_if), "warn").otherwise("pass")
        else:
            status = F.when(_meets(c.warn_if), "warn").otherwise("pass")
        rows.append(counted.select(F.lit(c.name).alias("check_name"), "failures", status.alias("status")))
    return reduce(lambda a, b: a.unionByName(b), rows)
