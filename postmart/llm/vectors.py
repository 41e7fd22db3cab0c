"""Vectors as whole numbers, so that sums and distances over them are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components stay below this size: squared distances then fit a long up to 128 dimensions.
LIMIT = 1 << 27


def matrix(column: pa.Array, width: int, dtype=np.int32) -> np.ndarray:
    """The packed vectors of a binary column, one a row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def packed(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a binary column."""
    size = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(size)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def commonest_width(vectors: DataFrame) -> int:
    """The number of components that most vectors have (the smaller one of a tie); 0 without vectors."""
    found = (vectors.groupBy(F.size("embedding").alias("width")).count().where("width > 0")
             .orderBy(F.desc("count"), "width").first())
    return found[0] if found else 0


def whole_numbers(vectors: DataFrame, width: int, scale: float) -> DataFrame:
    """(vec_id, vector): every component c as floor(scale * c), packed as 32-bit integers.

    Vectors that are NULL, have another width, or hold NULL or non-finite
    components are left out, as are those with a scaled component of 2^27 or more.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), width), False)
            batch = batch.filter(fits)
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            with np.errstate(all="ignore"):
                values = np.floor(values * scale)
            good = (np.abs(values) < LIMIT).all(axis=1)  # false for NaN, so for NULL too
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), packed(values[good].astype(np.int32))],
                                             names=["vec_id", "vector"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(convert, "vec_id long, vector binary")
