"""The corpus pipeline: from raw documents to token ids, one stage after another.

Each stage is a function of (spark, documents, tables_dir) that returns the
documents it keeps; :func:`run` writes every stage's result to the shared work
folder and hands it to the next, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm import byte_bpe, contamination, line_runs, near_duplicates, quality
from postmart.llm.queries import QUALITY_THRESHOLD, table, tokenizer
from postmart.llm.storage import stored


#: Words that an overlap with a benchmark item has at least to cost a document its place. Shorter ones,
#: such as the item "yes", stand in many innocent texts.
PASSAGE_WORDS = 8


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject. NULL and empty texts are judged like texts without words."""
    weights = quality.train(documents, table(spark, tables_dir, "labels"))
    return documents.where(quality.scorer(weights)(F.col("text")) >= QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without line runs that occur earlier; those of which nothing but blanks is left go. NULL texts stay.

    An input column ``removed_lines`` is left out, since the operator uses its name.
    """
    columns = [column for column in documents.columns if column != "removed_lines"]
    cut = line_runs.remove_repeated_runs(documents.select(columns))
    return (cut.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(F.col("removed_lines") == 0, F.col("n_chars"))
                        .otherwise(F.char_length("text").cast("long"))).select(columns))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the least id. Documents without an id stay."""
    groups = near_duplicates.near_duplicates(documents)
    copies = stored(groups.where("component_id < doc_id").select("doc_id").distinct(), "copies")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def drop_contaminated(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item of PASSAGE_WORDS words or more. NULL texts hold none."""
    overlaps = contamination.find_overlaps(documents.select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    hit = stored(overlaps.where(F.col("n_words") >= PASSAGE_WORDS).select("doc_id").distinct(), "contaminated")
    return documents.join(hit, documents["doc_id"].eqNullSafe(hit["doc_id"]), "left_anti")


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's packed token ids and their number, in place of its text (none for NULL and empty texts).

    They also take the place of input columns named ``ids`` and ``n_tokens``.
    """
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    return (documents.withColumn("ids", byte_bpe.encode(ranks)(F.col("text")))
            .withColumn("n_tokens", byte_bpe.token_count(F.col("ids"))).drop("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the encoded corpus."""
    documents = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
