"""Drop folders: read reseller CSV and XML files into the shapes the feeds parse.

A CSV file becomes ``file_name, line_no`` and its eleven raw text fields (the
header line is number 1 and is skipped); an XML file becomes ``file_name,
content``. Each file is read whole by one task (``wholetext``), which keeps
line numbers exact; daily reseller files are small, and many files spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.schemas import CSV_FIELDS

# A quoted text with "" for a quote; one CSV field, quoted or bare, after a comma; one
# record, which ends at a line break outside quotes (a quote never closed is plain text).
_QUOTED = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = rf',({_QUOTED}|[^,]*)'
_CSV_RECORD = rf'((?:[^"\n]++|{_QUOTED}|")*+)(?:\n|\z)'


def split_csv_line(line: Column) -> Column:
    """The fields of one CSV line as an array of text, quotes removed ('' stays '')."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), F.lit(1))


def csv_text_to_lines(files: DataFrame) -> DataFrame:
    """``file_name, content`` of whole CSV files -> one row per data line with its
    number (the header is line 1) and the eleven fields as text. A line with another
    number of fields has none, so its file is judged bad."""
    extra = [c for c in files.columns if c not in ("file_name", "content")]
    lines = files.select("file_name", *extra, F.posexplode(
        F.regexp_extract_all("content", F.lit(_CSV_RECORD), F.lit(1))).alias("pos", "raw"))
    data = lines.withColumn("line", F.regexp_replace("raw", r"\r\z", "")).where((F.col("pos") > 0) & (F.col("line") != ""))
    fields = data.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), *extra,
                         split_csv_line(F.col("line")).alias("_fields"))
    out = [F.col("file_name"), F.col("line_no"), *[F.col(c) for c in extra]]
    for i, name in enumerate(CSV_FIELDS):
        raw = F.when(F.size("_fields") == len(CSV_FIELDS), F.get("_fields", F.lit(i)))
        out.append(raw.alias(name))
    staged = fields.select(*out)
    return staged.select("file_name", "line_no", *extra,
                         *[_unquote_named(name) for name in CSV_FIELDS])


def _unquote_named(name: str) -> Column:
    f = F.col(name)
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(f).alias(name)


def read_whole_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """``file_name, content, modified_at, file_path`` of every file matching ``glob`` under ``path``."""
    df = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
          .text(path, wholetext=True))
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
                     F.col("_metadata.file_path").alias("file_path"))


def read_reseller_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of every ``*.csv`` file in a drop folder (placeholders and partial
    uploads are skipped by the name filter)."""
    return csv_text_to_lines(read_whole_files(spark, path, "*.csv").select("file_name", "content"))


def read_reseller_xml(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, content`` of every ``*.xml`` file in a drop folder."""
    return read_whole_files(spark, path, "*.xml").select("file_name", "content")


def list_drop(spark: SparkSession, path: str) -> DataFrame:
    """The drop-folder listing (``path, file_name, extension, size_bytes,
    modified_at``) without reading file contents."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
          .select("path", "length", "modificationTime"))
    name = F.element_at(F.split("path", "/"), -1)
    ext = F.when(name.contains("."), F.element_at(F.split(name, r"\."), -1)).otherwise(F.lit(""))
    return df.select("path", name.alias("file_name"), ext.alias("extension"),
                     F.col("length").alias("size_bytes"), F.col("modificationTime").cast("timestamp_ntz")
                     .alias("modified_at"))
