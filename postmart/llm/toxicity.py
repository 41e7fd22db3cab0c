"""Toxic texts, told by two Kneser-Ney language models.

One model is learned from texts labelled toxic, one from ordinary ones. As in the
lower order of any Kneser-Ney model, a word counts once for each different word it
follows, so neither copies of a text nor a word repeated over and over weigh more.
A rare word is judged by the longest beginning it shares with enough other words, so
unseen compounds and inflected forms are covered. Both models back off to the same
pooled counts: an expression whose class counts are few, or could differ by chance, is
as likely in either model and says nothing.

What remains is a table of expressions, each with the logarithm of how much likelier it is
in toxic texts. A text's evidence is their mean over all its words, the difference of
both log-likelihoods for its length. (Pairs of words as a further order made held-out
results worse: they learn which junk repeats itself.)
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postmart.llm.quality import is_held_out
from postmart.llm.storage import stored
from postmart.llm.words import chunks
from postmart.operators.relational import broadcast_if_small

#: What Kneser-Ney smoothing takes off every count.
DISCOUNT = 0.75
#: Letters that a word's beginning has, at least and at most; longer ones are whole words.
BEGINNING = (4, 9)
#: Class counts are used if an expression follows this many different words,
RARE = 5
#: if the two classes differ beyond chance (log-likelihood ratio statistic),
SIGNIFICANCE = 20.0
#: and if one model finds it this many times likelier than the other.
RATIO = 2.0
#: Steps to the unit in which evidence is counted when the boundary between the classes is sought.
STEPS = 2000
#: Expressions sent to every task, at most; a larger table is joined.
SENT_EXPRESSIONS = 200_000
#: Labels (a document's id and its class) sent likewise, so that texts need no shuffle.
SENT_LABELS = 1_000_000
#: Text bytes whose words are told apart at once.
PART_BYTES = 16 << 20

_SEPARATORS = r"[\x00-/:-@\[-`{-\x7f]+"  # ASCII but letters and digits
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 32


def words(text: Column) -> Column:
    """The lower-cased words of a text: what stands between ASCII blanks, signs and punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def coded_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """:func:`words` of many texts: (number of each word, the different words, the text of each word)."""
    lower = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    if not pc.sum(pc.binary_length(lower)).as_py():
        return np.empty(0, np.int64), pa.array([], pa.string()), np.empty(0, np.int64)
    data = np.frombuffer(lower.buffers()[2], np.uint8)
    spaced = pa.Array.from_buffers(pa.large_string(), len(lower), [None, lower.buffers()[1], pa.py_buffer(_LETTERS[data])],
                                   offset=lower.offset)
    split = pc.ascii_split_whitespace(spaced)
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    rows = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
    blank = pc.index(coded.dictionary, "").as_py()
    return codes[codes != blank], coded.dictionary, rows[codes != blank]


def training_labels(labels: DataFrame, label_col: str = "toxic") -> DataFrame:
    """(doc_id, toxic) of labelled documents outside the held-out fifth; of repeated labels the largest counts."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull() & ~is_held_out(F.col("doc_id")))
            .groupBy("doc_id").agg((F.max(label_col) > 0).alias("toxic")))


def class_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(word, toxic, ordinary): how many different words each word follows in texts of either class.

    A pair of words travels as one number: 40 bits of the word's hash, 23 of that of
    the word before it, and its class.
    """
    learned = (documents.select("doc_id", "text").join(broadcast_if_small(labels, SENT_LABELS), "doc_id")
               .select("text", "toxic"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, first = batch.column(1).to_numpy(zero_copy_only=False), 0
            for part in chunks(batch.column(0), PART_BYTES):
                codes, known, rows = coded_words(part)
                hashes = np.array([xxh64_intdigest(word, 42) for word in known.to_pylist()], np.uint64)[codes]
                before = np.zeros(len(codes), np.uint64)
                before[1:] = np.where(rows[1:] == rows[:-1], hashes[:-1] >> np.uint64(41), 0)
                label = toxic[first + rows].astype(np.uint64)
                first += len(part)
                found = np.unique((hashes >> np.uint64(24)) << np.uint64(24) | before << np.uint64(1) | label)
                yield pa.RecordBatch.from_pydict({"pair": found.view(np.int64)})

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(0), PART_BYTES):
                yield pa.RecordBatch.from_pydict({"word": coded_words(part)[1]})

    toxic = F.col("pair").bitwiseAND(F.lit(1)) == 1
    counts = (learned.mapInArrow(pairs, "pair long").distinct()
              .groupBy(F.shiftrightunsigned("pair", 24).alias("hash"))
              .agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("ordinary")))
    known = learned.select("text").mapInArrow(vocabulary, "word string").where("word != ''").distinct()
    return (known.withColumn("hash", F.shiftrightunsigned(F.xxhash64("word"), 24)).join(counts, "hash")
            .select("word", "toxic", "ordinary"))


def expressions(word: Column) -> Column:
    """A word's beginnings and, marked by a blank at its end, the whole word."""
    least, most = BEGINNING
    lengths = F.when(F.char_length(word) >= least, F.sequence(F.lit(least), F.least(F.char_length(word), F.lit(most))))
    return F.concat(F.transform(F.coalesce(lengths, F.array().cast("array<int>")), lambda n: F.substring(word, F.lit(1), n)),
                    F.array(F.concat(word, F.lit(" "))))


def expression_weights(counts: DataFrame) -> DataFrame:
    """(expression, weight) for the words and beginnings that tell toxic texts from ordinary ones.

    ``counts`` holds the class counts of every word. The result grows with the labelled
    vocabulary and is empty without texts of both classes.
    """
    toxic, ordinary = F.col("toxic"), F.col("ordinary")
    totals = counts.agg(F.sum(toxic), F.sum(ordinary), F.count_if(toxic > 0), F.count_if(ordinary > 0)).first()
    grouped = (counts.select(F.explode(expressions(F.col("word"))).alias("expression"), toxic, ordinary)
               .groupBy("expression").agg(F.sum(toxic).alias("toxic"), F.sum(ordinary).alias("ordinary")))
    if not totals[0] or not totals[1]:
        return grouped.select("expression", F.lit(0.0).alias("weight")).where("false")
    all_toxic, all_ordinary, toxic_words, ordinary_words = map(float, totals)
    shared = (toxic + ordinary) / (all_toxic + all_ordinary)

    def chance(count: Column, of: float, distinct: float) -> Column:
        return (F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * distinct * shared) / of

    def surprise(count: Column, share: float) -> Column:
        return F.when(count > 0, count * F.log(count / ((toxic + ordinary) * share))).otherwise(0.0)

    share = all_toxic / (all_toxic + all_ordinary)
    weight = F.log(chance(toxic, all_toxic, toxic_words) / chance(ordinary, all_ordinary, ordinary_words))
    telling = (toxic + ordinary >= RARE) & (2 * (surprise(toxic, share) + surprise(ordinary, 1 - share)) >= SIGNIFICANCE)
    return grouped.where(telling).select("expression", weight.alias("weight")).where(F.abs("weight") >= math.log(RATIO))


def sent_evidence(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """:func:`evidence` by weights that every task holds."""
    least, most = BEGINNING

    def weigh(word: str) -> float:
        """The weight of a word's longest expression that has one."""
        found = weights.get(word + " ")
        for length in range(min(most, len(word)), least - 1, -1):
            if found is not None:
                break
            found = weights.get(word[:length])
        return found or 0.0

    @F.arrow_udf("double")
    def mean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            means = [np.empty(0)]
            for part in chunks(batch, PART_BYTES):
                codes, known, rows = coded_words(part)
                weighed = np.array([weigh(word) for word in known.to_pylist()])
                sums = np.bincount(rows, weighed[codes] if len(codes) else None, len(part))
                means.append(sums / np.maximum(1, np.bincount(rows, minlength=len(part))))
            yield pa.array(np.concatenate(means), pa.float64())

    return documents.select("doc_id", mean("text").alias("evidence"))


def joined_evidence(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """:func:`evidence` by weights of any number, joined to the words of the documents."""
    vocabulary = documents.select(F.explode(words(F.col("text"))).alias("word")).distinct()
    known = stored(vocabulary.select("word", F.explode(expressions(F.col("word"))).alias("expression"))
                   .join(weights, "expression").groupBy("word")
                   .agg(F.max_by("weight", F.char_length("expression")).alias("weight")), "word-weights")
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                            F.posexplode_outer(words(F.col("text"))).alias("place", "word"))
    found = (rows.join(known, "word", "left").groupBy("doc_id", "text_hash")  # repeated rows share a mean
             .agg(F.avg(F.coalesce("weight", F.lit(0.0))).alias("evidence"),
                  F.count_if(F.coalesce("place", F.lit(0)) == 0).cast("int").alias("rows")))
    return found.select("doc_id", "evidence", F.explode(F.array_repeat(F.lit(1), F.col("rows")))).drop("col")


def evidence(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """(doc_id, evidence) for every document: the mean weight of its words; 0 without words."""
    if weights.count() > SENT_EXPRESSIONS:
        return joined_evidence(documents, weights)
    return sent_evidence(documents, {row.expression: row.weight for row in weights.collect()})


def boundary(found: DataFrame, labels: DataFrame) -> float:
    """The evidence that parts both classes with the least error shares; the middle of equally good values."""
    step = F.least(F.greatest(F.floor(F.col("evidence") * STEPS), F.lit(0)), F.lit(STEPS)).cast("int")
    rows = found.join(labels, "doc_id").groupBy(step.alias("step"), "toxic").count().collect()  # 2 * (STEPS + 1) at most
    counts = np.zeros((2, STEPS + 1))
    for row in rows:
        counts[int(row.toxic), row.step] = row["count"]
    below = np.cumsum(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)), axis=1)[:, :-1]
    errors = below[1] - below[0]  # toxic texts missed, less ordinary texts left alone
    return float(np.mean(np.flatnonzero(errors <= errors.min() + 1e-12)) + 1) / STEPS


def score(documents: DataFrame, labels: DataFrame, label_col: str = "toxic") -> DataFrame:
    """(doc_id, score) for every row of ``documents``: 0 to 1, from 0.5 on likelier toxic.

    Learned from all labelled documents outside the held-out fifth. NULL, empty and
    wordless texts score 0, as does everything if either class has no labelled texts.
    Rows without an id are scored, but not learned from.
    """
    known = stored(training_labels(labels, label_col), "training-labels")
    weights = stored(expression_weights(stored(class_counts(documents, known), "class-counts")), "expression-weights")
    found = stored(evidence(documents, weights), "evidence")
    middle = boundary(found, known)
    above = F.greatest("evidence", F.lit(0.0))
    return found.select("doc_id", (above / (above + middle)).alias("score"))
