"""A quality classifier: logistic regression over hashed word n-grams.

Training follows the regularised leader (FTRL-proximal), one labelled document
at a time. A document's features are the hashed one- and two-word sequences of
its words and the one- to three-word sequences of the words' shapes (which kinds
of characters a word holds, how it ends, whether it repeats the word before).
Every feature weighs its share of the document, so a score is one sparse dot
product, and long and short texts compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.llm.words import chunks, mix, words

#: Weights are addressed by this many bits of a feature's hash.
FEATURE_BITS = 18
#: Labelled documents used for training, at most.
TRAINING_DOCUMENTS = 6000
#: Passes over them.
EPOCHS = 2

_KINDS = np.zeros(256, np.uint8)  # character kinds of a byte, as bits
_KINDS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
_KINDS[48:58] = 2
_KINDS[65:91] = 4
_KINDS[97:123] = 8
_KINDS[128:] = 16
_SCALE = np.float32(8)


def features(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature numbers of every word, one array per kind of n-gram, and each text's word bounds.

    An n-gram that would begin in the text before is replaced by the bare word.
    """
    found = words(texts, lower=False)
    count = len(found.hashes)
    if not count:
        return [], found.bounds
    kinds = np.bitwise_or.reduceat(_KINDS[found.data], found.starts).astype(np.uint64)
    filled = np.flatnonzero(_KINDS[found.data] != 0)
    last = filled[np.searchsorted(filled, np.append(found.starts[1:], len(found.data))) - 1]
    ending = np.where(_KINDS[found.data[last]] == 1, found.data[last], 0).astype(np.uint64)
    same = np.zeros(count, np.uint64)
    same[1:] = found.hashes[1:] == found.hashes[:-1]
    shapes = mix(kinds | ending << np.uint64(8) | same << np.uint64(16))
    position = np.arange(count) - np.repeat(found.bounds[:-1], np.diff(found.bounds))

    def chain(values: np.ndarray, size: int, salt: int) -> np.ndarray:
        total = values + np.uint64(salt)
        for back in range(1, size):
            before = np.zeros(count, np.uint64)
            before[back:] = values[:-back]
            before[position < back] = 0
            total = total * np.uint64(0xD6E8FEB86659FD93) + before
        return (mix(total) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)

    return [chain(found.hashes, 1, 1), chain(found.hashes, 2, 2),
            chain(shapes, 1, 3), chain(shapes, 2, 4), chain(shapes, 3, 5)], found.bounds


def _sparse(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(feature numbers, values) of each text."""
    for part in chunks(texts):
        kinds, bounds = features(part)
        for first, stop in zip(bounds[:-1], bounds[1:]):
            if first == stop:
                yield np.empty(0, np.int32), np.empty(0, np.float32)
                continue
            numbers, counts = np.unique(np.concatenate([k[first:stop] for k in kinds]), return_counts=True)
            yield numbers, (counts * (_SCALE / np.float32(stop - first))).astype(np.float32)


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS,
                      alpha: float = 0.1, beta: float = 1.0, l1: float = 0.002, l2: float = 0.02) -> np.ndarray:
    """FTRL-proximal weights; the last one is the bias. Examples are seen in a fixed shuffled order."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at) -> np.ndarray:
        pull = z[at]
        return np.where(np.abs(pull) <= l1, 0.0,
                        -(pull - np.sign(pull) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            numbers, values, label = examples[k]
            at, x = np.append(numbers, size - 1), np.append(values, np.float32(1))
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            rate = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient ** 2
    return weights(np.arange(size)).astype(np.float32)


def is_held_out(document: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by the checksum of its id."""
    return F.crc32(F.coalesce(document.cast("string"), F.lit(""))) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, label_col: str = "quality",
          limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights learned from at most ``limit`` labelled documents outside the held-out fifth.

    The sample is the labelled documents with the smallest hashed ids, so it
    does not depend on the order of rows. Rows without an id or a label are
    skipped; of repeated labels the largest counts. Without any examples all
    weights are 0 and every score is 0.5.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull() & ~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``limit`` small rows
              .select("text", "label").repartition(1))  # and as many texts

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for (numbers, values), label in zip(_sparse(batch.column(0)), batch.column(1).to_pylist()):
                examples.append((numbers, values, label))
        examples.sort(key=lambda e: (len(e[0]), e[0].tobytes(), e[2]))
        yield pa.RecordBatch.from_pydict({"weights": [follow_the_leader(examples).tobytes()]})

    learned = sample.mapInArrow(learn, "weights binary").first()
    return np.frombuffer(learned[0], np.float32) if learned else follow_the_leader([])


def scorer(weights: np.ndarray) -> Callable[[Column], Column]:
    """A function from a text column to its score: the chance, 0 to 1, that a text is labelled 1.

    Texts without words (NULL, empty, blank) get the score of the bias alone.
    """
    bias, table = float(weights[-1]), weights[:-1] * _SCALE

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            sums = []
            for part in chunks(batch):
                kinds, bounds = features(part)
                total = np.zeros(bounds[-1] + 1)
                for numbers in kinds:
                    total[1:] += table[numbers]
                total = np.cumsum(total)
                sums.append((total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(1, np.diff(bounds)))
            logits = np.concatenate(sums) if sums else np.empty(0)
            yield pa.array(1 / (1 + np.exp(-np.clip(logits + bias, -30, 30))), pa.float64())

    return score
