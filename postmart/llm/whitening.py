"""Whitening of embeddings: uncorrelated components of unit variance.

The scatter of the centred vectors is summed over all tasks. Its Cholesky factor,
taken with pivots, is a narrow triangle even when dimensions depend on each other.
One-sided Jacobi rotations make the columns of that factor orthogonal: their squared
lengths are then the eigenvalues of the scatter, and their directions the components.
The scatter is never squared on the way, so small eigenvalues keep their precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.llm.storage import stored
from postmart.llm.vectors import commonest_width, matrix, packed, whole_numbers


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A matrix F, triangular up to the order of its rows, with F @ F.T = scatter; one column per independent dimension."""
    rest, size = scatter.astype(np.float64).copy(), len(scatter)
    factor = np.zeros((size, size))
    least = np.finfo(float).eps * size * max(0.0, rest.diagonal().max(initial=0.0))
    for column in range(size):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            return factor[:, :column]
        factor[:, column] = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(factor[:, column], factor[:, column])
        rest[pivot], rest[:, pivot] = 0, 0  # exactly: this dimension is done
    return factor


def _pairings(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of ``count`` columns in rounds in which no column occurs twice."""
    players = np.arange(count + count % 2)
    for _ in range(len(players) - 1):
        left, right = players[:len(players) // 2], players[::-1][:len(players) // 2]
        real = (left < count) & (right < count)
        yield left[real], right[real]
        players = np.concatenate([players[:1], players[-1:], players[1:-1]])


def orthogonal_columns(factor: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """``factor`` with its columns rotated against each other until all are orthogonal, longest first."""
    columns = factor.copy()
    for _ in range(sweeps):
        worst = 0.0
        for left, right in _pairings(columns.shape[1]):
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            cosine = np.abs(ab) / np.sqrt(aa * bb)
            worst = max(worst, cosine.max(initial=0.0))
            turn = cosine > 1e-16
            half = np.where(turn, (bb - aa) / (2 * np.where(turn, ab, 1)), 0)
            tangent = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cos = 1 / np.hypot(1, tangent)
            columns[:, left], columns[:, right] = cos * (a - tangent * b), cos * (b + tangent * a)
        if worst < 1e-15 * max(1, len(factor)):
            break
    return columns[:, np.argsort(-(columns ** 2).sum(axis=0), kind="stable")]


def _sums(vectors: DataFrame, width: int, dtype, middle: np.ndarray | None = None) -> np.ndarray:
    """Sums over all packed vectors: of their components, or with a ``middle`` of the products of centred pairs.

    Each task sends one row per number, so the driver gets ``width`` squared of them at most.
    """
    kind = "double" if middle is not None or dtype == np.float64 else "long"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.float64 if kind == "double" else np.int64) if middle is None else np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.column(0), width, dtype)
            if middle is None:
                total += rows.sum(axis=0, dtype=total.dtype)
            else:
                centred = rows - middle
                total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

    found = (vectors.select("vector").mapInArrow(add, f"place long, total {kind}")
             .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect())
    return np.array([row.total for row in found]).reshape(-1 if middle is None else (width, width))


def whiten(vectors: DataFrame, components: int = 8, scale: float = 1024.0) -> DataFrame:
    """The first whitened components of every vector of (vec_id, embedding), one row each.

    A component c of a vector becomes the whole number floor(scale * c). A constant
    added to it would change nothing, since vectors are centred before anything else.
    Returns vec_id, component (from 1, by falling variance), n (vectors), deviation
    (squared distance of n times the vector from the sum of all vectors; NULL if
    beyond a long), whitened, explained (the component's share of the total variance)
    and identity_error (largest entry by which the covariance of all whitened vectors
    differs from the identity). Vectors that :func:`postmart.llm.vectors.whole_numbers`
    leaves out get no rows, nor do those of another width than most. Repeated rows count
    each. There are as many components as independent dimensions, if fewer than asked
    for: none for a single vector or for equal ones.
    """
    spark = vectors.sparkSession
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = commonest_width(vectors)
    if not width:
        return spark.createDataFrame([], result)
    points = stored(whole_numbers(vectors, width, scale), "scaled-vectors")
    count = points.count()
    if not count:
        return spark.createDataFrame([], result)
    total = _sums(points, width, np.int32)
    columns = orthogonal_columns(pivoted_cholesky(_sums(points, width, np.int32, total / count) / count))
    variances = (columns ** 2).sum(axis=0)
    kept = min(components, len(variances))
    if not kept:
        return spark.createDataFrame([], result)
    project = columns[:, :kept] / variances[:kept]  # unit components, over the square root of their variance

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = count * matrix(batch.column(1), width).astype(np.int64) - total
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 62
            deviation = pa.array((np.where(fits[:, None], away, 0) ** 2).sum(axis=1), mask=~fits)
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, packed(away / count @ project)],
                                             names=["vec_id", "deviation", "vector"])

    white = stored(points.mapInArrow(apply, "vec_id long, deviation long, vector binary"), "whitened-vectors")
    middle = _sums(white, kept, np.float64) / count
    error = float(np.abs(_sums(white, kept, np.float64, middle) / count - np.eye(kept)).max())
    shares = (variances[:kept] / variances.sum()).tolist()

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.repeat(np.arange(batch.num_rows), kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), batch.num_rows)),
                 batch.column(1).take(pa.array(rows)), pa.array(matrix(batch.column(2), kept, np.float64).ravel())],
                names=["vec_id", "component", "deviation", "whitened"])

    rows = white.mapInArrow(unfold, "vec_id long, component int, deviation long, whitened double")
    explained = F.element_at(F.array(*map(F.lit, shares)), F.col("component"))
    return rows.select("vec_id", "component", F.lit(count).cast("long").alias("n"), "deviation", "whitened",
                       explained.alias("explained"), F.lit(error).alias("identity_error"))
