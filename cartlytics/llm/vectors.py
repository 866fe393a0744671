"""Integer components of embedding vectors, in Spark columns and in Arrow batches."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or any component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def to_matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of equal length as a matrix with one row per list."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(column) and len(values) % len(column):
        raise ValueError("vectors differ in length")
    return values.reshape(len(column), len(values) // max(1, len(column)))


def to_lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists, one per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))
