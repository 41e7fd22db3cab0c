"""Benchmark passages in training documents, in DataFrame operations only.

A seed is the hash of a few words at fixed distances; the words between them are
ignored, so a passage still shares seeds after some of its words were replaced.
The seeds of all benchmark items are joined with those of every position of every
document. Each hit aligns a document with an item, and the aligned words around
it decide: a document is contaminated if, of some WINDOW neighbouring words of an
item (all words of a shorter one), at least MIN_EQUAL percent stand at the same
places in the document.

With this mask, any two replaced words in a window leave a seed intact, which is
as many as the rule allows, so no such window is missed. Items shorter than a window
are cut into one part more than the words that may be replaced, so one part is
intact; each part is a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.llm.storage import stored

#: Word positions that make a seed.
MASK = (0, 1, 3, 6, 7)
#: Neighbouring words compared, and the percentage that must be equal.
WINDOW, MIN_EQUAL = 13, 80
#: Benchmark seeds are sent to every executor up to this many (about 100 MB); more are joined by a shuffle.
BROADCAST_SEEDS = 2_000_000


def _words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1)


def _once(value: Column) -> Column:
    """A generator of the one value, which keeps the optimizer from repeating its expression in later ones."""
    return F.explode_outer(F.array(value))


def _seeds(table: DataFrame, words: Column, mask: tuple[int, ...]) -> DataFrame:
    """``table`` with a row (_at, _seed) for each place where the mask fits the array ``words``."""
    hashed = table.select("*", _once(F.transform(words, lambda word: F.xxhash64(word))).alias("_hashes"))
    seeds = F.transform(F.sequence(F.lit(0), F.size("_hashes") - 1 - mask[-1]),
                        lambda at: F.xxhash64(*[F.get("_hashes", at + step) for step in mask]))
    return (hashed.where(F.size("_hashes") > mask[-1])
            .select(*table.columns, F.posexplode_outer(seeds).alias("_at", "_seed")))


def _part(n_words: int, min_equal: int) -> int:
    """Words in each part of a short item."""
    return n_words // (n_words * (100 - min_equal) // 100 + 1)


def find_overlaps(documents: DataFrame, benchmark: DataFrame, mask: tuple[int, ...] = MASK, window: int = WINDOW,
                  min_equal: int = MIN_EQUAL) -> DataFrame:
    """One row for each document (doc_id, text) and benchmark item (item_id, text) that overlap.

    ``first_word`` and ``n_words`` tell where the overlap stands in the document, and
    ``n_equal`` how many words of its best window are equal. NULL and empty texts
    overlap nothing. Rows that repeat give one result; rows without an id are reported
    under NULL.
    """
    items = stored(benchmark.select(F.filter(_words(F.col("text")), lambda w: w != "").alias("item_words"))
                   .where(F.size("item_words") > 0).distinct()
                   .withColumn("item", F.xxhash64("item_words")), "benchmark-items")
    n_words = F.size("item_words")
    seeds = _seeds(items.where(n_words >= window), F.col("item_words"), mask)
    parts: dict[int, list[int]] = {}
    for n, in items.where(n_words < window).select(n_words).distinct().collect():
        parts.setdefault(_part(n, min_equal), []).append(n)
    for part, lengths in parts.items():
        seeds = seeds.union(_seeds(items.where(n_words.isin(lengths)), F.col("item_words"), tuple(range(part)))
                            .where(F.col("_at") % part == 0))
    wanted = stored(seeds.select("_seed", "item", n_words.alias("n"), F.col("_at").alias("item_at")), "benchmark-seeds")
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    texts = documents.select("doc_id", _once(_words(F.col("text"))).alias("words"))
    places = _seeds(texts, F.col("words"), mask).drop("words")
    for part in parts:
        places = places.union(_seeds(texts, F.col("words"), tuple(range(part))).drop("words"))
    hits = stored(places.join(wanted, "_seed")
                  .select("doc_id", F.struct("item", "n", (F.col("_at") - F.col("item_at")).alias("shift")).alias("hit"))
                  .groupBy("doc_id").agg(F.collect_set("hit").alias("hits")), "seed-hits")

    # The words of the document that stand where those of the item should. Texts are split before hits are unfolded.
    shift, n = F.col("hit.shift"), F.col("hit.n")
    aligned = (documents.select(F.col("doc_id").alias("_doc"), "text")
               .join(hits, F.col("_doc").eqNullSafe(F.col("doc_id")))
               .select("doc_id", _once(_words(F.col("text"))).alias("words"), "hits")
               .select("doc_id", "words", F.explode("hits").alias("hit"))
               .select("doc_id", F.col("hit.item").alias("item"), shift.alias("shift"), _once(
                   F.slice("words", F.greatest(shift, F.lit(0)) + 1, n + F.least(shift, F.lit(0)))).alias("found")))
    skipped, width = F.greatest(-F.col("shift"), F.lit(0)), F.least(F.lit(window), F.size("item_words"))
    equal = F.zip_with("found", F.slice("item_words", skipped + 1, F.size("found")), lambda a, b: (a == b).cast("int"))

    def total(flags: Column) -> Column:
        return F.aggregate(flags, F.lit(0), lambda so_far, flag: so_far + flag)

    def good_windows(flags: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(flags) - width)
        sums = F.transform(places, lambda at: F.struct(at.alias("at"), total(F.slice(flags, at + 1, width)).alias("equal")))
        return F.filter(sums, lambda found: found["equal"] * 100 >= width * min_equal)

    overlaps = (aligned.join(items, "item")
                .where((F.size("found") >= width) & (total(equal) * 100 >= width * min_equal))
                .select("doc_id", "item", "shift", width.alias("width"),
                        F.explode(F.flatten(F.transform(F.array(equal), good_windows))).alias("window"))
                .groupBy("doc_id", "item", "shift", "width")
                .agg(F.min("window.at").alias("first"), F.max("window.at").alias("last"), F.max("window.equal").alias("n_equal"))
                .groupBy("doc_id", "item").agg(F.max(F.struct(
                    "n_equal", (F.col("last") - F.col("first") + F.col("width")).alias("n_words"),
                    (F.greatest("shift", F.lit(0)) + F.col("first")).alias("first_word"))).alias("best")))
    named = benchmark.select("item_id", F.xxhash64(F.filter(_words(F.col("text")), lambda w: w != "")).alias("item")).distinct()
    return overlaps.join(named, "item").select("doc_id", "item_id", "best.first_word", "best.n_words", "best.n_equal")
