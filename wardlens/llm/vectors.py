"""Helpers for DataFrames with a vector column."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, size, transform

VECTOR_COLUMN = "embedding"


def filter_valid_vectors(df: DataFrame, column: str = VECTOR_COLUMN) -> DataFrame:
    """Keep rows whose vector is non-null, non-empty and contains only finite values."""
    is_finite = forall(column, lambda x: F.abs(x.cast("double")) < math.inf)
    return df.filter((size(column) > 0) & is_finite)


def quantize_vectors(
    df: DataFrame, scale: int, column: str = VECTOR_COLUMN
) -> DataFrame:
    """Apply :func:`filter_valid_vectors`, then quantize each element to ``floor(x * scale)``."""
    quantized = transform(column, lambda x: floor(x.cast("double") * scale))
    return filter_valid_vectors(df, column).withColumn(column, quantized)


def get_dimension(df: DataFrame, column: str = VECTOR_COLUMN) -> int:
    """Return the vector dimension, or 0 for empty input. Raise ``ValueError`` if lengths differ."""
    min_size, max_size = df.agg(F.min(size(column)), F.max(size(column))).first()
    if min_size != max_size:
        raise ValueError(f"vectors have from {min_size} to {max_size} entries")
    return min_size or 0


def vectors_to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert an Arrow array of vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array of vectors; the inverse of :func:`vectors_to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
