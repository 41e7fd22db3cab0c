"""Corpus queries: each applies one operator to the whole of its table.

Each is a function of (spark, tables_dir) over ``<tables_dir>/<table>.parquet``.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names; every
executor must see it under the same path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm import (byte_bpe, centroids, contamination, line_runs, near_duplicates, nearest, quality,
                          repeated_text, token_files, toxicity, web_archives, whitening)

#: Texts with at least this chance of being good are predicted good.
QUALITY_THRESHOLD = 0.3
#: Texts with at least this score are predicted toxic.
TOXIC_THRESHOLD = 0.5
#: The id that closes each document in token files.
END_OF_TEXT = 1


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives and read back: payload size, digest, and whether a record revisits another."""
    captures = table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("record_id"), "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    packages = web_archives.write_packages(web_archives.mark_revisits(captures))
    records = web_archives.read_records(web_archives.read_index(packages))
    return records.select(F.expr("try_cast(substring_index(record_id, ':', -1) as long)").alias("page_id"),
                          "payload_bytes", "payload_digest", "record_type",
                          F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"), "url")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score from a classifier trained outside the held-out fifth."""
    documents = table(spark, tables_dir, "documents")
    weights = quality.train(documents, table(spark, tables_dir, "labels"))
    return documents.select(
        "doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"),
        quality.scorer(weights)(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def write_and_read_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as bit-packed token files, read back: each document's place, length and checksum of ids."""
    manifest = token_files.write_token_files(table(spark, tables_dir, "documents"),
                                             tokenizer("word_bpe_49k.json"), END_OF_TEXT)
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", byte_bpe.token_count(F.col("ids")).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids and the text decoded from them, as counts and digests."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode(ranks)(F.col("text")).alias("ids"))
    return encoded.select("doc_id", byte_bpe.token_count(F.col("ids")).alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode(ranks)(F.col("ids")), 256).alias("decoded_sha256"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line runs of 50 words or more that occur earlier in the corpus."""
    return line_runs.remove_repeated_runs(table(spark, tables_dir, "documents")) \
        .select("doc_id", "text", "removed_lines")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item and the place of the overlap."""
    return contamination.find_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group: three-word shingles, 85 % of the union shared; the first stays."""
    grouped = near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), size=3, percent=85)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur elsewhere, as counts and a digest."""
    return repeated_text.remove_repeats(table(spark, tables_dir, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster out of eight, its squared distance and the digest of its centroid."""
    found = centroids.cluster(table(spark, tables_dir, "embeddings"))
    components = F.array_join(F.transform("centroid", lambda c: c.cast("string")), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(components, 256).alias("centroid_sha256"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score from language models trained outside the held-out fifth."""
    scored = toxicity.score(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return scored.select("doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_THRESHOLD).cast("int").alias("predicted"))


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every vector."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"))
