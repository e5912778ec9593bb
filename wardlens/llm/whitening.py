"""PCA whitening: project embeddings onto their leading components, scaled to unit variance.

Spark deduplicates the vectors, computes their mean, and sums the centred outer products. Only that
square matrix, whose size depends on the dimension alone, is collected for :mod:`.spectrum`.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    lit,
    posexplode,
    split,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)
from pyspark.sql.types import IntegralType

from wardlens.llm.spectrum import leading_eigenpairs
from wardlens.llm.tasks import Batches, sum_partition_arrays, ship_library
from wardlens.llm.vectors import (
    VECTOR_COLUMN,
    get_dimension,
    vectors_to_matrix,
    filter_valid_vectors,
    matrix_to_vectors,
)
from wardlens.sources.folders import materialize, materialization_scope


@dataclass(frozen=True)
class WhiteningModel:
    """Model fitted by :func:`fit_whitening`.

    Attributes:
        count: Number of distinct vectors.
        sums: Per-dimension sums of the distinct vectors; exact for integer input.
        projection: One column per component: its unit eigenvector divided by the square root of
            its eigenvalue.
        explained: Explained variance ratio of each component.
        identity_error: Maximum absolute difference between the measured covariance of the whitened
            vectors and the identity matrix.
    """

    count: int
    sums: list[Decimal | float]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviation(self, column: str) -> Column:
        """The squared length of ``count * vector - sums`` for whole numbers; null beyond a long."""
        sums = split(lit(",".join(map(str, self.sums))), ",").try_cast("array<long>")
        count = lit(self.count).cast("long")
        diffs = zip_with(
            column, sums, lambda x, s: try_subtract(try_multiply(count, x), s)
        )
        zero = lit(0).cast("long")
        return aggregate(diffs, zero, lambda acc, d: try_add(acc, try_multiply(d, d)))


def fit_whitening(
    df: DataFrame, components: int, column: str = VECTOR_COLUMN
) -> WhiteningModel:
    """Fit a whitening model on the top principal ``components`` of the distinct vectors in ``column``.

    Duplicate vectors count once. Vectors that are null, empty or contain null or non-finite values
    are excluded; mixed lengths raise an error. Zero-variance directions are dropped, so fewer than
    two distinct vectors yield a model with no components. Components with equal variance are
    orthogonal and in arbitrary order. Other columns are ignored.
    """
    with materialization_scope():
        vectors = materialize(
            filter_valid_vectors(df, column)
            .select(col(column).alias(VECTOR_COLUMN))
            .distinct()
        )
        dimension = get_dimension(vectors)
        count = vectors.count()
        sums = _sum_by_dimension(vectors)
        covariance = _covariance(vectors, count, _mean(sums, count), None)

        eigenpairs = leading_eigenpairs(covariance, components)
        variances = np.array([pair.value for pair in eigenpairs])
        eigenvectors = np.reshape(
            [pair.vector for pair in eigenpairs], (len(eigenpairs), dimension)
        )
        projection = eigenvectors.T / np.sqrt(variances)

        whitened_covariance = _covariance(
            vectors, count, _mean(sums, count), projection
        )
    identity_error = float(
        np.abs(whitened_covariance - np.eye(len(eigenpairs))).max(initial=0)
    )
    return WhiteningModel(
        count, sums, projection, variances / np.trace(covariance), identity_error
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = VECTOR_COLUMN
) -> DataFrame:
    """Add a ``whitened`` vector column with one element per component.

    Rows without a valid vector are dropped; duplicates are kept. Other columns pass through, nulls
    included, except that an existing ``whitened`` column is replaced. Empty input yields empty output.
    """
    ship_library(df.sparkSession)
    mean = _mean(model.sums, model.count)
    shared = df.sparkSession.sparkContext.broadcast((mean, model.projection))

    @arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(_centre_and_project(vectors, *shared.value))

    return filter_valid_vectors(df, column).withColumn("whitened", whiten_udf(column))


def _sum_by_dimension(vectors: DataFrame) -> list[Decimal | float]:
    is_integral = isinstance(
        vectors.schema[VECTOR_COLUMN].dataType.elementType, IntegralType
    )
    total = F.sum(col("col").cast("decimal(20, 0)" if is_integral else "double"))
    by_dimension = vectors.select(posexplode(VECTOR_COLUMN)).groupBy("pos").agg(total)
    return [value for _, value in sorted(by_dimension.collect())]


def _mean(sums: list[Decimal | float], count: int) -> np.ndarray:
    return np.array([total / count for total in sums], float)


def _covariance(
    vectors: DataFrame, count: int, mean: np.ndarray, projection: np.ndarray | None
) -> np.ndarray:
    size = len(mean) if projection is None else projection.shape[1]
    shared = vectors.sparkSession.sparkContext.broadcast((mean, projection))
    return sum_partition_arrays(
        vectors, partial(_sum_outer_products, shared, size), np.zeros((size, size))
    ) / max(count, 1)


def _sum_outer_products(shared: Broadcast, size: int, batches: Batches) -> np.ndarray:
    total = np.zeros((size, size))
    for batch in batches:
        centred = _centre_and_project(batch[VECTOR_COLUMN], *shared.value)
        total += centred.T @ centred
    return total


def _centre_and_project(
    vectors: pa.Array, mean: np.ndarray, projection: np.ndarray | None
) -> np.ndarray:
    centred = vectors_to_matrix(vectors, len(mean)) - mean
    return centred if projection is None else centred @ projection
