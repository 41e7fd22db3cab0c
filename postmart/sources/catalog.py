"""Catalog: typed lookups, publishing results in a namespace, and scanning
tables found by name pattern."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postmart.operators.relational import union_relations


def load_seed(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """A typed lookup (such as the city list) read with its declared schema.
    CSV seeds have a header; values are kept exactly (no trimming)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (reader.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return reader.format(fmt).load(path)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if missing, storing its tables under ``location``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{loc}")


def materialize(df: DataFrame, namespace: str, name: str) -> None:
    """Publish ``df`` as a fully replaced table in ``namespace``."""
    df.write.mode("overwrite").format("parquet").saveAsTable(f"`{namespace}`.`{name}`")


def materialize_view_sql(spark: SparkSession, namespace: str, name: str, sql: str) -> None:
    """Publish a persistent view defined by SQL over published tables."""
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {sql}")


def published_objects(spark: SparkSession, namespace: str) -> DataFrame:
    """``namespace, name, kind, rows`` for every table and view in ``namespace``;
    rows are counted by reading each object back through the catalog."""
    parts = []
    for t in spark.catalog.listTables(namespace):
        if t.isTemporary:
            continue
        kind = "view" if t.tableType.upper() == "VIEW" else "table"
        n = spark.table(f"`{namespace}`.`{t.name}`").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(n.select(F.lit(namespace).alias("namespace"), F.lit(t.name).alias("name"),
                              F.lit(kind).alias("kind"), "rows"))
    if not parts:
        return spark.createDataFrame([], "namespace string, name string, kind string, rows bigint")
    return reduce(lambda a, b: a.unionByName(b), parts)


def _like(pattern: str) -> re.Pattern:
    """A case-insensitive SQL LIKE pattern ('%' any run, '_' one character)."""
    out = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return re.compile(f"^{out}$", re.IGNORECASE)


def find_tables(spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = "") -> list[str]:
    """Qualified names ('namespace.table', lower case) matching the patterns."""
    sp, tp = _like(schema_pattern), _like(table_pattern)
    ex = _like(exclude) if exclude else None
    found = []
    for db in spark.catalog.listDatabases():
        if not sp.match(db.name):
            continue
        for t in spark.catalog.listTables(db.name):
            if t.isTemporary or not tp.match(t.name) or (ex is not None and ex.match(t.name)):
                continue
            found.append(f"{db.name}.{t.name}".lower())
    return sorted(found)


def scan_tables_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str,
                           exclude: str = "", source_column_name: str = "source_relation") -> DataFrame:
    """Read every matching table as one table, each row tagged with its
    'namespace.table' source (a union by column name)."""
    names = find_tables(spark, schema_pattern, table_pattern, exclude)
    if not names:
        raise ValueError(f"no table matches {schema_pattern}.{table_pattern}")
    rels = [spark.table(n) for n in names]
    return union_relations(rels, names, source_column_name=source_column_name)
