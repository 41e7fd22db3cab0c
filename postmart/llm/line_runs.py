"""Removal of repeated runs of lines, in DataFrame operations only.

Rule: a line goes if it lies in a run of consecutive lines with at least
``min_words`` words that also occurs earlier, in order of document id and line.
Blank lines are no lines of a run; they go if the lines before and after them go.

Suffixes of the line sequences are ranked by prefix doubling: the name of a run
of 1, 2, 4, … lines is the hash of the names of its halves, so suffixes that
share a prefix share its name. The suffixes with one name are an interval of the
suffix array with that common prefix, found by grouping names instead of one
global sort. A run of any other length is named by the two powers of two that
cover it. Of an interval the first occurrence stays, and later ones are deleted.

It is enough to look at the shortest run with enough words from each line onwards
and at the shortest one up to each line: together they cover every longer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words that a repeated run must have.
MIN_WORDS = 50


def _lines(keyed: DataFrame) -> DataFrame:
    """One row per line that is not blank: its number, id, words and the words before it."""
    text = F.trim("_line")
    order = Window.partitionBy("_row").orderBy("at")
    return (keyed.select("_row", "_id", "_hash", F.posexplode(F.split("_text", "\n", -1)).alias("at", "_line"))
            .where(text != "")
            .select("_row", "_id", "_hash", "at", F.xxhash64(text).alias("line"),
                    (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long").alias("words"))
            .withColumn("until", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("before", F.col("until") - F.col("words"))
            .withColumn("following", F.coalesce(F.lead("at").over(order), F.col("at") + 1)))


def _by_length(names: list[Column], length: Column) -> Column:
    """Of the names of runs of 1, 2, 4, … lines, that of the longest run within ``length``."""
    chosen = names[0]
    for level, name in enumerate(names[1:], 1):
        chosen = F.when(length >= 2 ** level, name).otherwise(chosen)
    return chosen


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs with ``min_words`` words from and up to each line: first and last line, the line that follows, and name."""
    order = Window.partitionBy("_row").orderBy("at")
    levels = range(min_words.bit_length())  # a line has a word, so such a run has at most min_words lines
    named = lines.withColumn("from0", F.col("line"))
    for level in levels[1:]:
        half = 2 ** (level - 1)
        named = named.withColumn(f"from{level}", F.xxhash64(
            f"from{level - 1}", F.lead(f"from{level - 1}", half).over(order)))
    for level in levels:  # the run that ends at a line began 2^level - 1 lines before
        named = named.withColumn(f"upto{level}", F.lag(f"from{level}", 2 ** level - 1).over(order))
    onwards = Window.partitionBy("_row").orderBy("before").rangeBetween(0, min_words - 1)
    upwards = Window.partitionBy("_row").orderBy("until").rangeBetween(1 - min_words, 0)
    heads, tails = F.struct(*[f"from{k}" for k in levels]), F.struct(*[f"upto{k}" for k in levels])

    ends = F.struct("at", "following")

    def run(frame, first: Column, end: Column, head: Column, tail: Column) -> Column:
        length = F.count("*").over(frame)
        name = F.xxhash64(length, _by_length([head[f"from{k}"] for k in levels], length),
                          _by_length([tail[f"upto{k}"] for k in levels], length))
        return F.when(F.sum("words").over(frame) >= min_words,
                      F.struct(first.alias("first"), end["at"].alias("last"), end["following"].alias("following"),
                               name.alias("name")))

    runs = named.select(
        "_id", "_hash",
        run(onwards, F.col("at"), F.last(ends).over(onwards), heads, F.last(tails).over(onwards)).alias("onwards"),
        run(upwards, F.first("at").over(upwards), ends, F.first(heads).over(upwards), tails).alias("upwards"))
    return (runs.select("_id", "_hash", F.explode(F.array("onwards", "upwards")).alias("run"))
            .where("run IS NOT NULL").select("_id", "_hash", "run.*"))


def _later_copies(runs: DataFrame) -> DataFrame:
    """Runs that occur earlier as well. Only names that repeat are joined back."""
    place = F.struct("_id", "_hash", "first")
    repeated = runs.groupBy("name").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")) \
        .where("earliest < latest").select("name", "earliest")
    return runs.join(repeated, "name").where(place > F.col("earliest")).select("_id", "_hash", "first", "last", "following")


def _merged(spans: DataFrame) -> DataFrame:
    """Spans of each document that overlap or follow each other joined, as one sorted array."""
    order = Window.partitionBy("_id", "_hash").orderBy("first", "last")
    reach = F.max("following").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("opens", (F.coalesce(reach, F.lit(-1)) < F.col("first")).cast("int"))
            .withColumn("island", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("_id", "_hash", "island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("_id", "_hash").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_spans")))


def remove_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``documents`` with later copies of repeated line runs cut from the text.

    All rows and columns stay; ``removed_lines`` is added (the lines cut, blank
    ones included) and replaces a column of that name. A text of which nothing is
    left is empty; NULL stays NULL. Documents without an id come before all
    others. Rows equal in id and text count as one document, and each keeps the
    same lines.
    """
    keyed = documents.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"),
                             F.col(text_col).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    cuts = _merged(_later_copies(_shortest_runs(_lines(keyed), min_words)))
    cuts = cuts.select(F.col("_id").alias("_cut_id"), F.col("_hash").alias("_cut_hash"), "_spans")
    lines = F.split(text_col, "\n", -1)
    # What stays lies between the end of one span and the start of the next.
    opens = F.concat(F.array(F.lit(0)), F.transform("_spans", lambda s: s["last"] + 1))
    closes = F.concat(F.transform("_spans", lambda s: s["first"]), F.array(F.size(lines)))
    stays = F.flatten(F.transform(F.arrays_zip(opens.alias("a"), closes.alias("b")),
                                  lambda s: F.slice(F.col("_lines"), s["a"] + 1, s["b"] - s["a"])))
    removed = F.aggregate("_spans", F.lit(0), lambda total, s: total + s["last"] - s["first"] + 1)
    return (documents.drop("removed_lines")
            .join(cuts, documents[id_col].eqNullSafe(F.col("_cut_id"))
                  & (F.xxhash64(documents[text_col]) == F.col("_cut_hash")), "left")
            .withColumn("_lines", F.when(F.col("_spans").isNotNull(), lines))
            .withColumn(text_col, F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(F.array_join(stays, "\n")))
            .withColumn("removed_lines", F.coalesce(removed, F.lit(0)))
            .drop("_cut_id", "_cut_hash", "_spans", "_lines"))
