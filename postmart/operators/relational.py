"""Relational operators over DataFrames.

All of them are compositions of Spark's own operators. Where the obvious form
would funnel a hot key into one task (a window over a key holding a third of
the rows), a partial aggregate is used instead so map-side combining bounds
the work per task.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# Lookups larger than this are never broadcast; the planner's shuffle join is used instead.
BROADCAST_MAX_ROWS = 1_000_000


def _names(cols) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned as is and the planner (with AQE) picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def latest_per_key(df: DataFrame, keys, by="loaded_timestamp") -> DataFrame:
    """Keep the latest version of each key.

    Versions are ordered by the ``by`` columns descending with NULL last, then by
    the remaining columns descending in schema order with NULL last, so the
    winner is the same under any row order or partitioning and exact repeats
    collapse to one row.

    Runs as ``groupBy(keys).agg(max(struct(by..., rest...)))``: a partial
    aggregate, so each task combines its own versions before the shuffle and a
    hot key never has to be sorted inside a single task.
    """
    keys = _names(keys)
    by = _names(by)
    rest = [c for c in df.columns if c not in keys and c not in by]
    order = by + rest
    if not order:
        return df.select(*keys).distinct()
    winner = F.max(F.struct(*[F.col(c) for c in order])).alias("_latest")
    return (df.groupBy(*keys).agg(winner)
            .select(*[F.col(c) for c in keys], *[F.col(f"_latest.{c}").alias(c) for c in order])
            .select(*df.columns))


def _parse_order(order_by) -> list[tuple[str, bool]]:
    """'a desc, b' or ['a desc', 'b'] -> [('a', False), ('b', True)] (True = ascending)."""
    items = order_by.split(",") if isinstance(order_by, str) else list(order_by)
    out = []
    for item in items:
        parts = item.strip().split()
        if not parts:
            continue
        asc = not (len(parts) > 1 and parts[1].lower() == "desc")
        out.append((parts[0], asc))
    return out


def _descending_form(c: str, dtype: T.DataType, asc: bool):
    """Struct fields that sort ``c`` so that the wanted first row is the greatest:
    descending with NULL last as (is not NULL, value); ascending with NULL first
    as (is NULL, reversed value). None when the type cannot be reversed."""
    col = F.col(c)
    if not asc:
        return [col.isNotNull(), col]
    if isinstance(dtype, T.NumericType):
        reverse = -col
    elif isinstance(dtype, T.DateType):
        reverse = -F.unix_date(col)
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        reverse = -F.timestamp_diff("MICROSECOND", epoch, col.cast("timestamp_ntz"))
    elif isinstance(dtype, T.BooleanType):
        reverse = ~col
    else:
        return None
    return [col.isNull(), reverse]


def deduplicate(df: DataFrame, partition_by, order_by) -> DataFrame:
    """Keep the first row of each partition under ``order_by`` (e.g. 'line_no desc').

    Rows that tie on the ordering are separated by their remaining columns, so
    the result is deterministic. Rows holding NULLs are kept like any other.
    The pick is a partial aggregate (max or min of a struct): mixed directions
    are folded into one by reversing ascending numeric, date, time and boolean
    columns; only a mixed ordering with ascending text falls back to ``row_number``.
    """
    keys = _names(partition_by)
    order = _parse_order(order_by)
    by = [c for c, _ in order]
    rest = [c for c in df.columns if c not in keys and c not in by]

    def pick(fields, fn):
        winner = fn(F.struct(*fields, *[F.col(c).alias(f"_r_{c}") for c in df.columns if c not in keys]))
        return (df.groupBy(*keys).agg(winner.alias("_first"))
                .select(*[F.col(c) for c in keys], *[F.col(f"_first._r_{c}").alias(c) for c in df.columns
                                                     if c not in keys])
                .select(*df.columns))

    directions = {asc for _, asc in order}
    if len(directions) <= 1:
        asc = directions.pop() if directions else False
        fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(by + rest)]
        return pick(fields, F.min if asc else F.max)
    forms = [_descending_form(c, df.schema[c].dataType, asc) for c, asc in order]
    if all(f is not None for f in forms):
        fields = [e.alias(f"_o{i}_{j}") for i, form in enumerate(forms) for j, e in enumerate(form)]
        fields += [F.col(c).alias(f"_t_{c}") for c in rest]
        return pick(fields, F.max)
    sort = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
    tie = [F.col(c).desc_nulls_last() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*sort, *tie)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def star(df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but the excluded ones (matched case-insensitively), in order, optionally renamed."""
    skip = {c.lower() for c in exclude}
    keep = [c for c in df.columns if c.lower() not in skip]
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in keep])


def blank_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Turn '' into NULL in string columns (all of them by default); whitespace stays."""
    wanted = set(_names(columns)) if columns is not None else None
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType) and (wanted is None or field.name in wanted):
            c = F.nullif(c, F.lit(""))
        out.append(c.alias(field.name))
    return df.select(*out)


def project_source(df: DataFrame, mapping: dict) -> DataFrame:
    """Select and rename: ``{new_name: source_column}``; one source may feed several names."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(new) for new, src in mapping.items()])


def new_rows(source: DataFrame, target: DataFrame, keys) -> DataFrame:
    """Source rows whose key is absent from the target, with NULL keys matching NULL keys."""
    keys = _names(keys)
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [source[k].eqNullSafe(t[f"_t_{k}"]) for k in keys])
    return source.join(t, cond, "left_anti")


def with_scalar(df: DataFrame, query: DataFrame, name: str, default=None) -> DataFrame:
    """Attach the first cell of ``query`` to every row as ``name``, or ``default`` when
    the query returns no row (a NULL first cell stays NULL).

    The one-row side is broadcast on a constant key: its size is bounded by the limit.
    """
    first = query.limit(1).select(F.col(query.columns[0]).alias("_value"), F.lit(True).alias("_found"),
                                  F.lit(0).alias("_one"))
    dtype = query.schema.fields[0].dataType
    fallback = F.lit(default).cast(dtype) if not isinstance(default, Column) else default.cast(dtype)
    joined = df.withColumn("_one", F.lit(0)).join(F.broadcast(first), "_one", "left")
    value = F.when(F.col("_found").isNull(), fallback).otherwise(F.col("_value"))
    return joined.select(*[F.col(c) for c in df.columns], value.alias(name))


def column_values(df: DataFrame, column: str, max_records: int | None = None, default=None,
                  where=None, order_by: Column | None = None) -> DataFrame:
    """Distinct values of ``column`` (NULL included) with their row count ``n`` and
    ``position``, most frequent first, ties by value ascending (NULL last).

    ``order_by`` replaces the row count as the ordering with another aggregate
    over each value's rows (descending, e.g. ``F.max("created_at")``). ``where``
    filters first, ``max_records`` limits. When no row passes, the result is the
    default: one row with value ``default``, n 0 and position 1.
    """
    src = df.where(where) if where is not None else df
    aggs = [F.count(F.lit(1)).alias("n")]
    if order_by is not None:
        aggs.append(order_by.alias("_order"))
    counts = src.groupBy(F.col(column).alias("value")).agg(*aggs)
    first = F.col("n").desc() if order_by is None else F.col("_order").desc_nulls_last()
    order = [first, F.col("value").asc_nulls_last()]
    if max_records is not None:
        counts = counts.orderBy(*order).limit(max_records)
    ranked = counts.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                           "value", "n")
    vtype = df.schema[column].dataType
    fallback = (df.sparkSession.range(1)
                .select(F.lit(1).alias("position"), F.lit(default).cast(vtype).alias("value"),
                        F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("_one"))
                .join(ranked.limit(1).select(F.lit(0).alias("_one")), "_one", "left_anti")
                .drop("_one"))
    return ranked.unionByName(fallback)


def slug_text(text: str | None) -> str:
    """The Python twin of :func:`postmart.functions.slugify`, for column names."""
    if text is None:
        return ""
    s = re.sub(r"[ -]+", "_", text.lower())
    s = re.sub(r"[^a-z0-9_]", "", s)
    return "_" + s if s[:1].isdigit() else s


_AGGS = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "avg": F.avg}
_CMPS = {"=": "__eq__", "!=": "__ne__", "<>": "__ne__", "<": "__lt__", "<=": "__le__", ">": "__gt__",
         ">=": "__ge__"}


def pivot(df: DataFrame, by, column: str, values: Sequence, agg: str = "sum", cmp: str = "=",
          prefix: str = "", suffix: str = "", then_value=1, else_value=0, distinct: bool = False,
          slug_names: bool = True) -> DataFrame:
    """One conditional aggregate per value: ``agg(when(column cmp value, then).otherwise(else))``.

    Unlike native ``pivot`` this allows any comparison, and with the defaults an
    empty cell is 0, not NULL. Column names are ``prefix + value + suffix``,
    slugified unless ``slug_names`` is false.
    """
    keys = _names(by)
    fn = _AGGS[agg]

    def as_col(v):
        return v if isinstance(v, Column) else (F.col(v) if isinstance(v, str) and v in df.columns else F.lit(v))

    aggs = []
    for v in values:
        hit = getattr(F.col(column), _CMPS[cmp])(F.lit(v))
        expr = F.when(hit, as_col(then_value)).otherwise(as_col(else_value))
        if distinct:
            expr = F.sum_distinct(expr) if agg == "sum" else F.count_distinct(expr)
        else:
            expr = fn(expr)
        label = slug_text(str(v)) if slug_names else str(v)
        aggs.append(expr.alias(f"{prefix}{label}{suffix}"))
    return df.groupBy(*keys).agg(*aggs)


def unpivot(df: DataFrame, cast_to: str = "string", exclude=(), remove=(), field_name: str = "field_name",
            value_name: str = "value") -> DataFrame:
    """Columns to rows: ``exclude`` columns stay as identifiers, ``remove`` columns go, the
    rest become (field_name, value) pairs cast to ``cast_to``. NULL values are kept."""
    ids = _names(exclude)
    drop = set(_names(remove))
    values = [c for c in df.columns if c not in ids and c not in drop]
    typed = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in values])
    return typed.unpivot(ids, values, field_name, value_name)


def group_by_leading(df: DataFrame, n: int, *aggs: Column) -> DataFrame:
    """Aggregate by the first ``n`` columns."""
    return df.groupBy(*df.columns[:n]).agg(*aggs)


def union_relations(relations: Sequence[DataFrame], names: Sequence[str], column_override: dict | None = None,
                    include=(), exclude=(), source_column_name: str | None = "source_relation",
                    where=None) -> DataFrame:
    """Union tables of different shapes by column name.

    Columns keep first-seen order and first-seen type unless overridden; a
    column a table lacks is NULL. Each row is tagged with its relation name in a
    leading ``source_column_name`` column (None omits it); ``where`` filters
    each input. ``include`` with ``exclude``, or no column left, is an error.
    """
    include, exclude = _names(include), _names(exclude)
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for rel in relations:
        for f in rel.schema.fields:
            key = f.name.lower()
            if key in types:
                continue
            if include and key not in {c.lower() for c in include}:
                continue
            if exclude and key in {c.lower() for c in exclude}:
                continue
            order.append(f.name)
            types[key] = override.get(key, f.dataType)
    if not order:
        raise ValueError("no columns left to union")
    parts = []
    for rel, name in zip(relations, names):
        present = {c.lower(): c for c in rel.columns}
        src = rel.where(where) if where is not None else rel
        cols = []
        if source_column_name:
            cols.append(F.lit(name).alias(source_column_name))
        for c in order:
            dtype = types[c.lower()]
            cols.append((F.col(present[c.lower()]).cast(dtype) if c.lower() in present
                         else F.lit(None).cast(dtype)).alias(c))
        parts.append(src.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _literal(value) -> Column:
    """A literal that keeps TIMESTAMP_NTZ semantics for naive datetimes."""
    import datetime as dt
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(value)


def high_water_mark(target: DataFrame, column: str):
    """The greatest non-NULL ``column`` of the target, or None when there is none."""
    return target.agg(F.max(column)).first()[0]


def after_high_water_mark(source: DataFrame, target: DataFrame, column: str = "loaded_timestamp") -> DataFrame:
    """Source rows strictly newer than the target's greatest ``column``.

    The mark is one scalar, applied as a literal so the filter reaches the scan
    (Parquet row-group and partition pruning). A NULL mark (empty target, or only
    NULLs) passes every row; otherwise NULL values never pass.
    """
    mark = high_water_mark(target, column)
    if mark is None:
        return source
    return source.where(F.col(column) > _literal(mark))
