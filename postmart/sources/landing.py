"""Landing tables: typed reads and append-only snapshot loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart import schemas


def read_landing(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landing table stored as Parquet under ``base_dir`` with its declared schema."""
    schema = schemas.LANDING[name]
    return spark.read.schema(schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Landing:
    """The landing tables of one warehouse, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.LANDING:
            raise AttributeError(name)
        return read_landing(self.spark, self.base_dir, name)


def stamp(df: DataFrame, loaded_at: str) -> DataFrame:
    """Add ``loaded_timestamp`` = the load time ('yyyy-MM-dd HH:mm:ss') to every row."""
    return df.withColumn("loaded_timestamp", F.lit(loaded_at).cast("timestamp_ntz"))


def append_snapshot(snapshot: DataFrame, landing_path: str, loaded_at: str) -> DataFrame:
    """Append a full snapshot to an append-only landing table, partitioned by load date.

    Every row is stamped with the one load time; earlier loads are untouched, so
    a key landed twice has two versions told apart by ``loaded_timestamp``.
    Returns the rows of this load as read back (the load-date partition is pruned).
    """
    rows = stamp(snapshot, loaded_at).withColumn("load_date", F.to_date("loaded_timestamp"))
    rows.write.mode("append").partitionBy("load_date").parquet(landing_path)
    landed = snapshot.sparkSession.read.parquet(landing_path)
    at = F.lit(loaded_at).cast("timestamp_ntz")
    return (landed.where((F.col("load_date") == F.to_date(at)) & (F.col("loaded_timestamp") == at))
            .drop("load_date"))
