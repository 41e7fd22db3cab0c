"""Exact k-means on whole-number vectors, by equal-average equal-variance search.

A vector's nearest centroid is sought among the centroids sorted by their mean,
outward from the vector's own. For d components, sums s and spreads
v = sqrt(d * sum of squares - s^2), a squared distance is never below
((s - s')^2 + (v - v')^2) / d. So the search ends where the means alone lie too far
apart, skips centroids whose spread differs too much, and computes only the other
distances, in integers.

Every round is one pass over the vectors. Tasks send sums for each centroid, so
what reaches the driver is k rows of d numbers however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.llm.storage import stored
from postmart.llm.vectors import matrix, whole_numbers

#: Vectors handled at once.
BLOCK = 8_192


class Search:
    """Finds the nearest of some centroids for blocks of vectors."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)
        sums = self.centroids.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.sums, self.spreads = sums[self.order].astype(np.float64), self._spreads(self.centroids)[self.order]

    @staticmethod
    def _spreads(rows: np.ndarray) -> np.ndarray:
        values = rows.astype(np.float64)
        return np.sqrt(rows.shape[1]) * np.sqrt(((values - values.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance) of each vector; ties go to the smaller number."""
        vectors = vectors.astype(np.int64)
        count, width = len(self.order), vectors.shape[1]
        sums, spreads = vectors.sum(axis=1).astype(np.float64), self._spreads(vectors)
        best, found = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), count)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        edged = np.concatenate([self.sums, [np.inf, -np.inf]])  # places count and -1 lie beyond every vector
        open_rows = np.arange(len(vectors))
        while len(open_rows):
            up, down = edged[above[open_rows]] - sums[open_rows], sums[open_rows] - edged[below[open_rows]]
            gap = np.minimum(up, down)
            reach = width * best[open_rows].astype(np.float64) * (1 + 1e-9) + 1  # room for rounding: ties must be seen
            near = gap ** 2 <= reach  # false at infinity: no centroid is left
            open_rows, gap, reach, rising = open_rows[near & np.isfinite(gap)], gap[near & np.isfinite(gap)], \
                reach[near & np.isfinite(gap)], (up < down)[near & np.isfinite(gap)]
            place = np.where(rising, above[open_rows], below[open_rows])
            above[open_rows] += rising
            below[open_rows] -= ~rising
            like = gap ** 2 + (spreads[open_rows] - self.spreads[place]) ** 2 <= reach
            rows, numbers = open_rows[like], self.order[place[like]]
            distances = ((vectors[rows] - self.centroids[numbers]) ** 2).sum(axis=1)
            closer = (distances < best[rows]) | ((distances == best[rows]) & (numbers < found[rows]))
            best[rows[closer]], found[rows[closer]] = distances[closer], numbers[closer]
        return found, best


def _first_centroids(points: DataFrame, count: int, seed: int, width: int) -> np.ndarray:
    """The vectors whose ids, behind the seed, have the smallest SHA-256 digests."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = points.select("vector", digest.alias("digest")).orderBy("digest", "vector").limit(count).collect()
    return np.frombuffer(b"".join(bytes(row.vector) for row in chosen), np.int32).reshape(-1, width).astype(np.int64)


def _next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the rounded-down mean of the vectors nearest to it; one without vectors stays."""
    width = centroids.shape[1]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, sums = Search(centroids), np.zeros((len(centroids), width + 1), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                block = matrix(batch.column(0).slice(first, BLOCK), width)
                numbers = search.nearest(block)[0]
                order = np.argsort(numbers, kind="stable")
                used, starts = np.unique(numbers[order], return_index=True)
                sums[used, 1:] += np.add.reduceat(block[order].astype(np.int64), starts)
                sums[used, 0] += np.diff(np.append(starts, len(order)))
        number, place = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"number": number, "place": place, "total": sums[number, place]})

    found = (points.select("vector").mapInArrow(totals, "number long, place long, total long")
             .groupBy("number", "place").agg(F.sum("total").alias("total")).collect())  # k * (width + 1) rows at most
    sums = np.zeros((len(centroids), width + 1), np.int64)
    for row in found:
        sums[row.number, row.place] = row.total
    moved = sums[:, 1:] // np.maximum(1, sums[:, :1])
    return np.where(sums[:, :1] > 0, moved, centroids)


def cluster(vectors: DataFrame, count: int = 8, rounds: int = 10, width: int = 64, scale: float = 1024.0,
            seed: int = 3) -> DataFrame:
    """Assign every vector of (vec_id, embedding) to one of ``count`` clusters.

    Returns vec_id, cluster, distance (squared, between the scaled vector and its
    centroid), cluster_inertia and inertia (distances summed over the cluster and
    over all vectors) and centroid (its components). Vectors of another width, or
    with missing, non-finite or huge components, are left out
    (:func:`postmart.llm.vectors.whole_numbers`). Repeated rows are vectors of their
    own. With fewer vectors than clusters there are as many clusters as vectors.
    """
    points = stored(whole_numbers(vectors, width, scale), "scaled-vectors")
    centroids = _first_centroids(points, count, seed, width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _next_centroids(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(centroids)
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                numbers, distances = search.nearest(matrix(part.column(1), width))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(numbers, pa.int32()), pa.array(distances)],
                                                 names=["vec_id", "cluster", "distance"])

    assigned = stored(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered-vectors")
    sums = {row[0]: row[1] for row in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}  # a row per cluster
    facts = points.sparkSession.createDataFrame(
        [(number, sums.get(number, 0), sum(sums.values()), centroid.tolist()) for number, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", *facts.columns[:1], "distance", *facts.columns[1:])
