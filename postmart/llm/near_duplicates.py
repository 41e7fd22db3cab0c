"""Near-duplicate documents by MinHash, confirmed on whole shingle sets.

A document is the set of its distinct word n-grams. One permutation of the hash
space is cut into BINS equal bins; a signature holds the least hash of each, and
an empty bin borrows from a full one in an order of its own (optimal
densification). Bands of the signature are bucket keys.

Documents with equal sets are one node from the start. Within a bucket, nodes are
linked to a centre only, the node that shares most buckets, so a bucket of n nodes
gives n - 1 candidate pairs. Pairs that pass the exact test join components.

A star can miss a link between two nodes that are both unlike its centre. So nodes
of buckets that still hold several components are compared again by their rarest
shingles: two sets that share P percent of their union have a shingle in common
among the rarest 100 - P percent of each. A passage that many documents share is
never among those, unless it is nearly all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmart.llm.storage import stored
from postmart.llm.words import chunks, mix, ngrams, words

BINS = 128
#: Signature values in a band. With 25 bands of 5, a pair with similarity 0.85 is missed once in two million.
BAND = 5

_ORDER = np.array([np.random.default_rng(k).permutation(BINS) for k in range(BINS)]).T  # places tried by each bin


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): text i has the distinct, ascending shingle hashes from bounds[i] to bounds[i + 1].

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    found = words(texts)
    lengths = np.diff(found.bounds)
    grams, rows = ngrams(found.hashes, size), found.rows()
    inside = rows[:len(grams)] == rows[size - 1:] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = lengths[short] > k
        whole[more] = mix(whole[more] * np.uint64(31) + found.hashes[found.bounds[short[more]] + k])
    hashes = np.concatenate([grams[inside], whole])
    rows = np.concatenate([rows[:len(grams)][inside], short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(lengths) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of BINS values for each set; the row of an empty set is 0."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    least = np.ones(len(hashes), bool)  # hashes ascend within a set, so the first of a bin is its least
    least[1:] = (bins[1:] != bins[:-1]) | (rows[1:] != rows[:-1])
    table = np.zeros((len(bounds) - 1, BINS), np.uint64)
    full = np.zeros(table.shape, bool)
    table[rows[least], bins[least]] = hashes[least]
    full[rows[least], bins[least]] = True
    own = full.copy()
    row, place = np.nonzero(~full & full.any(axis=1, keepdims=True))
    for step in range(BINS):
        if not len(row):
            break
        source = _ORDER[step][place]
        hit = own[row, source]
        table[row[hit], place[hit]] = table[row[hit], source[hit]]
        row, place = row[~hit], place[~hit]
    return table


def _described(documents: DataFrame, size: int) -> DataFrame:
    """Each document's set size, set fingerprint (two numbers) and bucket keys."""
    bands = BINS // BAND

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in chunks(batch.column(1)):
                hashes, bounds = shingle_sets(part, size)
                sums = np.concatenate([np.zeros((1, 2), np.uint64),
                                       np.cumsum(np.stack([mix(hashes), mix(hashes + np.uint64(1))], 1), axis=0, dtype=np.uint64)])
                prints = (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
                keys = np.zeros((len(part), bands), np.uint64)
                table = signatures(hashes, bounds)
                for k in range(BAND):
                    keys = mix(keys * np.uint64(31) + table[:, k:bands * BAND:BAND] + np.arange(bands, dtype=np.uint64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands), pa.int32()),
                                                 pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.array(np.diff(bounds), pa.int64()),
                     pa.array(np.ascontiguousarray(prints[:, 0])), pa.array(np.ascontiguousarray(prints[:, 1])), lists],
                    names=["doc_id", "n_shingles", "print1", "print2", "buckets"])
                first += len(part)

    return documents.mapInArrow(describe, "doc_id long, n_shingles long, print1 long, print2 long, buckets array<long>")


def _sets(documents: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The shingle sets of ``nodes`` as packed hashes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in chunks(batch.column(1)):
                hashes, bounds = shingle_sets(part, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)),
                     pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                    names=["node", "shingles"])
                first += len(part)

    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    return stored(texts.join(nodes, "node").mapInArrow(pack, "node long, shingles binary"), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs`` (a, b), those whose whole sets overlap by ``percent`` of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                kept.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return stored(pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")
                  .mapInArrow(compare, "a long, b long").distinct(), "links")


def _alike(n: str, other: str, percent: int) -> Column:
    """Whether sets of these sizes can share ``percent`` of their union."""
    return F.least(n, other) * 100 >= F.greatest(n, other) * percent


def _rare_pairs(sets: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in different components that share one of their rarest shingles."""
    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = np.frombuffer(packed.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), value)) for value in (node, len(hashes))]
                                                 + [pa.array(hashes)], names=["node", "n", "shingle"])

    rows = sets.mapInArrow(unfold, "node long, n long, shingle long")
    rarest = Window.partitionBy("node").orderBy("count", "shingle")
    prefix = (rows.join(rows.groupBy("shingle").count(), "shingle").withColumn("place", F.row_number().over(rarest))
              .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).where("count > 1")
              .join(component, "node", "left").withColumn("component", F.coalesce("component", "node")))
    prefix = stored(prefix.select("shingle", "node", "n", "place", "component"), "rare-shingles")
    mixed = prefix.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("shingle")
    prefix = prefix.join(mixed, "shingle")
    other = prefix.select("shingle", F.col("node").alias("b"), F.col("n").alias("n_b"),
                          F.col("place").alias("place_b"), F.col("component").alias("other"))
    # The smaller set needs fewer of its rarest, and what follows the shared one in both must still suffice.
    smaller = F.struct("n", "node") < F.struct("n_b", "b")
    early = F.col("place") <= F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent)) + 1
    enough = (1 + F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b"))) * (100 + percent) \
        >= percent * (F.col("n") + F.col("n_b"))
    return (prefix.join(other, "shingle").where(smaller & early & enough & (F.col("component") != F.col("other"))
                                                & _alike("n", "n_b", percent))
            .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct())


def connect(edges: DataFrame) -> DataFrame:
    """(node, component): the least node reachable over ``edges`` (a, b), for every node in them.

    Each round links every node to the least node around it and its neighbours to
    that one, which halves the way to the least node; rounds end when nothing changes.
    """
    both = edges.select("a", "b").union(edges.select("b", "a"))
    links = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    neighbours = stored(both.distinct(), "neighbours")
    while True:
        around = (neighbours.join(links, neighbours.b == links.node).groupBy("a").agg(F.min("component").alias("near")))
        closer = links.join(around, links.node == around.a).select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("_old"))
        jump = closer.select(F.col("node").alias("_node"), F.col("component").alias("_next"))
        moved = stored(closer.join(jump, closer.component == jump._node, "left").select(
            "node", F.least("component", F.coalesce("_next", "component")).alias("component"), "_old"), "labels")
        links = moved.select("node", "component")
        if moved.where("component < _old").isEmpty():
            return links


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each document (doc_id, text) with its ``n_shingles`` and ``component_id``, the least doc_id it is linked to.

    Two documents are linked if their sets of ``size``-word shingles share
    ``percent`` of their union. Words are runs of bytes other than white space,
    with A-Z in lower case. NULL, empty and blank texts are linked with nothing.
    Rows without a doc_id join the component of equal documents, or have none. Rows
    that share a doc_id are one document with several texts.
    """
    described = stored(_described(documents.select(F.col("doc_id").cast("long"), "text"), size), "described")
    prints = ["n_shingles", "print1", "print2"]
    nodes = stored(described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*prints)
                   .agg(F.min("doc_id").alias("node")), "nodes")
    representatives = described.join(nodes, (described.doc_id == nodes.node) & (described.print1 == nodes.print1)
                                     & (described.print2 == nodes.print2)).select("node", described.n_shingles.alias("n"), F.explode("buckets").alias("bucket"))
    members = stored(representatives.distinct(), "bucket-members")
    shared = members.groupBy("bucket").count().where("count > 1")
    members = stored(members.join(shared, "bucket"), "shared-buckets")
    # The node that shares its buckets with most others is the best centre.
    weight = members.groupBy("node").agg(F.sum("count").alias("weight"))
    waiting = stored(members.drop("count").join(weight, "node"), "shared-buckets")

    centre = waiting.groupBy("bucket").agg(F.min(F.struct(-F.col("weight"), "node", "n")).alias("centre"))
    pairs = stored(waiting.join(centre.select("bucket", F.col("centre.node").alias("a"), F.col("centre.n").alias("n_a")), "bucket")
                   .where((F.col("node") != F.col("a")) & _alike("n", "n_a", percent))
                   .select(F.least("node", "a").alias("a"), F.greatest("node", "a").alias("b")).distinct(), "pairs")
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "paired-nodes")
    links = _confirmed(pairs, _sets(documents, paired, size), percent)
    component = connect(links)

    placed = waiting.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("n")).where("low < high AND n > 2").select("bucket")
    unsettled = stored(placed.join(mixed, "bucket").select("node").distinct(), "unsettled-nodes")
    if not unsettled.isEmpty():
        sets = _sets(documents, unsettled, size)
        more = _confirmed(_rare_pairs(sets, component, percent), sets, percent)
        if not more.isEmpty():
            component = connect(links.union(more))

    named = nodes.join(component, "node", "left").select(*[F.col(c).alias(f"_{c}") for c in prints],
                                                          F.coalesce("component", "node").alias("component_id"))
    return described.join(named, (described.print1 == named._print1) & (described.print2 == named._print2)
                          & (described.n_shingles == named._n_shingles), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
