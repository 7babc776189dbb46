"""Helpers for fixed-length array columns: validation in Spark and Arrow/NumPy conversion."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, lit, size


def is_finite_vector(vector: Column, length: int) -> Column:
    """Check that the array has `length` elements and none is null, NaN or infinite."""
    infinity = float("inf")
    # array_contains returns null when there is no match and the array contains a null.
    is_complete = (size(vector) == length) & array_contains(
        vector, lit(infinity)
    ).isNotNull()
    # Spark orders NaN above infinity.
    return (
        is_complete & (array_min(vector) > -infinity) & (array_max(vector) < infinity)
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per list."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
