"""Nearest neighbours by inner product, through a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then filed under a leaf. A
query walks the tree best bin first: a priority queue always opens the closest node
not yet opened, which puts the leaves in an order of promise. How many leaves to
visit is calibrated: a set of queries is answered exactly, and visits widen until
the wanted recall of those answers is reached.

Inner products become distances by one more coordinate that gives all vectors the
same length. Leaves and their queries are compared in blocks of bounded size, so a
crowded leaf or a vector with many copies spreads over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.llm.storage import stored

#: Vectors the tree is fitted on, at most, and queries used for calibration.
SAMPLE, CALIBRATION = 20_000, 200
BRANCHES, MAX_DEPTH = 8, 3
#: Vectors a leaf should hold, and rows of each side compared at once.
LEAF_ROWS, BLOCK_ROWS = 1_000, 4_096
RECALL = 0.95


def _valid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed double-precision vectors; those that are NULL, zero or hold NULL or non-finite parts are left out."""
    for batch in batches:
        ids, rows = [], []
        for number, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            if number is None or not vector.is_valid or vector.values.null_count:
                continue
            values = vector.values.to_numpy().astype(np.float64)
            if len(values) and np.isfinite(values).all() and values.any():
                ids.append(number)
                rows.append(values.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], names=["id", "vector"])


def _matrix(packed, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(-1, width)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(1) - 2 * points @ centres.T


class Tree:
    """Hierarchical k-means; ``longest`` is the length all vectors are brought to."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.longest = float(np.sqrt((sample ** 2).sum(1).max()))
        self.nodes: list[tuple[np.ndarray, list[int]]] = []  # centres of the children, and their node or ~leaf
        self.leaves = 0
        self.root = self._grow(self._level(sample), depth, np.random.default_rng(0))

    def _level(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(0, self.longest ** 2 - (vectors ** 2).sum(1, keepdims=True))
        return np.hstack([vectors, np.sqrt(rest)])

    def _grow(self, points: np.ndarray, depth: int, rng: np.random.Generator) -> int:
        centres = np.unique(points, axis=0) if depth and len(points) else points[:0]
        if len(centres) < 2 * BRANCHES:
            self.leaves += 1
            return ~(self.leaves - 1)
        centres = centres[rng.choice(len(centres), BRANCHES, replace=False)]
        for _ in range(12):
            nearest = _distances(points, centres).argmin(1)
            centres = np.array([points[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)])
        nearest = _distances(points, centres).argmin(1)
        at = len(self.nodes)
        self.nodes.append((centres, []))
        self.nodes[at][1].extend(self._grow(points[nearest == k], depth - 1, rng) for k in range(BRANCHES))
        return at

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        points, at = self._level(vectors), np.full(len(vectors), self.root)
        while (at >= 0).any():
            for node in np.unique(at[at >= 0]):
                rows = np.flatnonzero(at == node)
                centres, children = self.nodes[node]
                at[rows] = np.array(children)[_distances(points[rows], centres).argmin(1)]
        return ~at

    def leaves_for(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a best-bin-first walk reaches them."""
        point = np.append(query * (self.longest / np.sqrt(query @ query)), 0)
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
                continue
            centres, children = self.nodes[node]
            for away, child in zip(_distances(point[None], centres)[0].tolist(), children):
                heapq.heappush(queue, (away, child))


def _best(queries, query_ids, vectors, ids, k: int) -> pd.DataFrame:
    """The k best vectors of one block for each query of another; equal scores by smaller id.

    Equal vectors are multiplied once: a matrix product may round the copies differently.
    """
    _, firsts, copies = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(),
                                  return_index=True, return_inverse=True)
    scores = (queries @ vectors[firsts].T)[:, copies]
    scores[query_ids[:, None] == ids[None]] = -np.inf
    count = min(k, len(ids))
    least = np.partition(scores, len(ids) - count, axis=1)[:, len(ids) - count]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, column = row[place < k], column[place < k]
    exact = np.einsum("ij,ij->i", queries[row], vectors[column])
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[column], "score": exact})


def _top(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query; partial results of the blocks are cut to k before they meet."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have the columns (vec_id, embedding). A query never finds its own id.
    Vectors that are NULL, zero or hold NULL or non-finite parts take no part, nor do
    those with another number of dimensions than most of the sample. With fewer than
    ``k`` other vectors, all of them are found.
    """
    packed = "id long, vector binary"
    table = stored(vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_valid, packed), "vectors")
    asked = stored(queries.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_valid, packed), "queries")
    result = "query_id long, vec_id long, score double"
    sample = table.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()  # bounded
    if sample.empty:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = int(sample["vector"].str.len().mode()[0]) // 8
    fits = F.octet_length("vector") == 8 * width
    table, asked = table.where(fits), asked.where(fits)
    total = table.count()
    depth = min(MAX_DEPTH, max(0, round(np.log(max(1, total / LEAF_ROWS)) / np.log(BRANCHES) + 0.5)))
    tree = Tree(_matrix(sample["vector"][sample["vector"].str.len() == 8 * width], width), depth)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.file(_matrix(batch.column(1).to_pylist(), width)) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.int32())], names=["id", "vector", "leaf"])

    filed = stored(table.mapInArrow(file, packed + ", leaf int"), "filed-vectors")

    # Calibration: exact answers for some queries, and how far down its list of leaves each answer lies.
    probes = asked.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION).toPandas()
    visits = tree.leaves
    if tree.leaves > 1 and len(probes):
        points, numbers = _matrix(probes["vector"], width), probes["id"].to_numpy()

        def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for first in range(0, len(frame), BLOCK_ROWS):
                    part = frame.iloc[first:first + BLOCK_ROWS]
                    found = _best(points, numbers, _matrix(part["vector"], width), part["id"].to_numpy(), k)
                    yield found.merge(part[["id", "leaf"]].drop_duplicates("id"), left_on="vec_id", right_on="id").drop(columns="id")

        true = _top(filed.mapInPandas(answer, result + ", leaf int"), k).toPandas()  # k rows for each probe
        place = {(n, leaf): p for n, q in zip(numbers, points) for p, leaf in enumerate(tree.leaves_for(q))}
        depths = np.sort([place[pair] for pair in zip(true["query_id"], true["leaf"])])
        if len(depths):
            visits = int(depths[min(len(depths) - 1, int(np.ceil(recall * len(depths))))]) + 1

    sizes = dict(filed.groupBy("leaf").count().collect())  # a row per leaf

    def reached(query: np.ndarray) -> list[int]:
        """The leaves a query visits: as many as calibrated, and more while they hold too few vectors."""
        leaves, held = [], 0
        for leaf in tree.leaves_for(query):
            if len(leaves) >= visits and held > k:
                break
            leaves.append(leaf)
            held += sizes.get(leaf, 0)
        return leaves

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [reached(query) for query in (_matrix(batch.column(1).to_pylist(), width) if batch.num_rows else [])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], names=["id", "vector", "leaves"])

    routed = asked.mapInArrow(route, packed + ", leaves array<int>").select("id", "vector", F.explode("leaves").alias("leaf"))
    routed = stored(routed, "routed-queries")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        """Blocks of each leaf: a row per leaf, of which there are at most BRANCHES ** MAX_DEPTH."""
        return rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    cut = F.broadcast(blocks(filed, "v_blocks").join(blocks(routed, "q_blocks"), "leaf"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        return rows.join(cut, "leaf").select(
            "leaf", "id", "vector", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), own).cast("int").alias(own[0]),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[0]))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        vectors, ids = _matrix(left["vector"], width), left["id"].to_numpy()
        return pd.concat([_best(_matrix(part["vector"], width), part["id"].to_numpy(), vectors, ids, k)
                          for part in (right.iloc[a:a + 1024] for a in range(0, len(right), 1024))])

    key = ["leaf", "v", "q"]
    found = (dealt(filed, "v_blocks", "q_blocks").groupBy(*key)
             .cogroup(dealt(routed, "q_blocks", "v_blocks").groupBy(*key)).applyInPandas(compare, result))
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
