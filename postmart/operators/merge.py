"""Type-1 merge of a staged batch into a table, as a pure DataFrame function."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Batches up to this many rows are broadcast into the merge; larger ones are shuffled with the target.
MERGE_BROADCAST_MAX_ROWS = 1_000_000


def upsert(target: DataFrame, source: DataFrame, keys, tracked, loaded_at: str,
           timestamp_column: str = "loaded_timestamp", broadcast_max_rows: int = MERGE_BROADCAST_MAX_ROWS
           ) -> DataFrame:
    """The next version of ``target`` after merging ``source`` (one row per key).

    * a key only in the source is inserted, stamped with ``loaded_at``;
    * a key in both whose tracked columns differ, compared NULL-safely (a change
      to or from NULL counts), takes the source's tracked values and is restamped;
    * every other target row, and every untracked column of a matched row, is
      kept as it was, timestamp included. No row is ever deleted.

    A batch of at most ``broadcast_max_rows`` rows (checked) is broadcast: the
    target is scanned, never shuffled. A larger batch is merged by one full outer
    join on the keys. The result has the target's columns in the target's order;
    the caller writes it to a new location and then switches readers, since a
    table cannot be overwritten while it is being read.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    tracked = [tracked] if isinstance(tracked, str) else list(tracked)
    src = source.select(*[c for c in source.columns if c != timestamp_column])
    small = broadcast_max_rows > 0 and src.limit(broadcast_max_rows + 1).count() <= broadcast_max_rows
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = src.select(*[F.col(c).alias(f"s_{c}") for c in src.columns], F.lit(True).alias("_in_s"))
    on = reduce(lambda a, b: a & b, [F.col(f"t_{k}").eqNullSafe(F.col(f"s_{k}")) for k in keys])
    if not small:
        return _merged(t.join(s, on, "full_outer"), target, keys, tracked, loaded_at, timestamp_column)
    kept = _merged(t.join(F.broadcast(s), on, "left"), target, keys, tracked, loaded_at, timestamp_column)
    batch_keys = src.select(*[F.col(k).alias(f"s_{k}") for k in keys])
    known = (target.select(*[F.col(k).alias(f"t_{k}") for k in keys])
             .join(F.broadcast(batch_keys), on, "left_semi"))   # at most one row per batch key
    new_on = reduce(lambda a, b: a & b, [F.col(f"s_{k}").eqNullSafe(F.col(f"t_{k}")) for k in keys])
    fresh = s.join(F.broadcast(known), new_on, "left_anti").select("*", F.lit(None).cast("boolean").alias("_in_t"))
    for c in target.columns:
        if f"t_{c}" not in fresh.columns:
            fresh = fresh.withColumn(f"t_{c}", F.lit(None).cast(target.schema[c].dataType))
    inserted = _merged(fresh, target, keys, tracked, loaded_at, timestamp_column)
    return kept.unionByName(inserted)


def changed_rows(target: DataFrame, source: DataFrame, keys: list[str], loaded_at: str,
                 timestamp_column: str = "loaded_timestamp") -> DataFrame:
    """What :func:`upsert` would insert or overwrite, if all columns but the keys are tracked.

    One row per such key: ``new``, the row as it will be, and ``old``, the target's row
    or NULL. Give ``source`` as a written table, since it is read more than once: a batch
    of at most ``MERGE_BROADCAST_MAX_ROWS`` first finds its rows in the target, and a
    larger one meets the whole target in a single join.
    """
    new = insert_all(source, target.schema, loaded_at, timestamp_column).select(F.struct("*").alias("new"))
    old = target.select(F.struct("*").alias("old"))
    same = reduce(lambda a, b: a & b, [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in keys])
    small = source.limit(MERGE_BROADCAST_MAX_ROWS + 1).count() <= MERGE_BROADCAST_MAX_ROWS
    found = old.join(new, same, "left_semi") if small else old
    tracked = [c for c in target.columns if c not in keys and c != timestamp_column]
    differs = reduce(lambda a, b: a | b, [~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in tracked])
    return new.join(found, same, "left").where(F.col("old").isNull() | differs)


def _merged(j: DataFrame, target: DataFrame, keys, tracked, loaded_at: str, timestamp_column: str) -> DataFrame:
    """Target-shaped rows from joined ``t_*`` / ``s_*`` columns and presence flags."""
    stamp = F.lit(loaded_at).cast("timestamp_ntz")
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    changed = reduce(lambda a, b: a | b, [~F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}")) for c in tracked])
    take_source = in_s & (~in_t | changed)
    out = []
    for c in target.columns:
        if c == timestamp_column:
            expr = F.when(take_source, stamp).otherwise(F.col(f"t_{c}"))
        elif c in keys:
            expr = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        elif c in tracked:
            expr = F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            expr = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def insert_all(source: DataFrame, schema, loaded_at: str, timestamp_column: str = "loaded_timestamp") -> DataFrame:
    """The first version of a table: every source row, stamped with ``loaded_at``,
    in the columns and types of ``schema``. Equal to ``upsert`` into an empty
    table, without the join."""
    return source.select(*inserted_columns(schema, loaded_at, timestamp_column))


def inserted_columns(schema, loaded_at: str, timestamp_column: str = "loaded_timestamp", **derived: Column) -> list[Column]:
    """The columns of :func:`insert_all`, some of them ``derived`` from others."""
    stamp = F.lit(loaded_at).cast("timestamp_ntz")
    cols = []
    for field in schema.fields:
        value = stamp if field.name == timestamp_column else derived.get(field.name, F.col(field.name))
        cols.append(value.cast(field.dataType).alias(field.name))
    return cols
