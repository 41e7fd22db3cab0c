from __future__ import annotations

from pyspark.sql import SparkSession

from postmart.plans.warehouse import LandingTables
from postmart.sources.landing import Landing


def landing(spark: SparkSession, tables_dir: str) -> Landing:
    return Landing(spark, tables_dir)


def landing_tables(spark: SparkSession, tables_dir: str) -> LandingTables:
    return LandingTables.from_landing(Landing(spark, tables_dir))
