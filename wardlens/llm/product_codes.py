"""Compress vectors to one byte per subvector with product quantization (Jégou et al., 2011).

Vectors must be integer-valued, as produced by :func:`.vectors.quantize_vectors`, so sums are exact
and results are independent of partitioning. *Codebooks* are an array indexed by subspace, centroid
and dimension. Each iteration of Lloyd's algorithm is one pass over all vectors: tasks assign
subvectors to centroids using :class:`.grid_cells.GridCellCache`, and only per-centroid sums and
counts are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    conv,
    flatten,
    from_json,
    lit,
    substring,
    transform,
)
from pyspark.sql.types import IntegralType

from wardlens.llm.arrays import to_binary_array
from wardlens.llm.documents import unique_column_name
from wardlens.llm.grid_cells import GridCellCache
from wardlens.llm.tasks import Batches, sum_partition_arrays, ship_library
from wardlens.llm.vectors import (
    VECTOR_COLUMN,
    get_dimension,
    vectors_to_matrix,
    filter_valid_vectors,
)
from wardlens.sources.folders import materialize, materialization_scope

MAX_CODEBOOK_SIZE = 256


def fit_codebooks(
    df: DataFrame,
    parts: int,
    size: int = MAX_CODEBOOK_SIZE,
    rounds: int = 4,
    column: str = VECTOR_COLUMN,
) -> np.ndarray:
    """Fit a codebook of ``size`` centroids for each of ``parts`` equal-width subspaces.

    Centroids are initialized from the vectors with the smallest ``vec_id``, with null IDs last and
    equal IDs ordered by vector. Each iteration updates every centroid to the mean, rounded down, of
    its assigned subvectors. Ties go to the lower centroid index, and centroids of empty clusters
    are left unchanged.

    Duplicate rows all contribute. Vectors that are null, empty or contain a null are skipped. Mixed
    dimensions, or a dimension not divisible by ``parts``, raise an error. With fewer than ``size``
    vectors there is one centroid per vector, so empty input gives empty codebooks. Other columns
    are ignored.
    """
    if parts < 1 or not 1 <= size <= MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"parts must be at least 1, and size from 1 to {MAX_CODEBOOK_SIZE}"
        )
    with materialization_scope():
        vectors = materialize(
            filter_valid_vectors(df, column).select(
                "vec_id", _as_long_vector(df, column)
            )
        )
        dimension = get_dimension(vectors)
        if dimension % parts:
            raise ValueError(
                f"{dimension} entries cannot be cut into {parts} equal parts"
            )
        seed_vectors = (
            vectors.orderBy(asc_nulls_last("vec_id"), VECTOR_COLUMN)
            .limit(size)
            .toArrow()
        )
        codebooks = _split_subvectors(
            seed_vectors[VECTOR_COLUMN].combine_chunks(), parts, dimension // parts
        )
        for _ in range(rounds if codebooks.size else 0):
            codebooks = _update_centroids(codebooks, vectors)
    return codebooks


def encode_vectors(
    df: DataFrame, codebooks: np.ndarray, column: str = VECTOR_COLUMN
) -> DataFrame:
    """Add ``code``, the one-byte nearest centroid index per subvector, and the squared ``error``.

    Rows without a valid vector are dropped, and duplicates are preserved. Other columns pass
    through, including nulls, unless an output column overwrites them. Empty input gives empty output.
    """
    ship_library(df.sparkSession)
    broadcast_codebooks = df.sparkSession.sparkContext.broadcast(codebooks)
    result_col = unique_column_name(df, "result")

    @arrow_udf("code binary, error long")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, assignments, distances in _assign_centroids(
            broadcast_codebooks.value, batches
        ):
            flat_codes = assignments.T.astype(np.uint8).ravel()
            codes = to_binary_array(
                flat_codes, np.arange(0, len(flat_codes) + 1, len(assignments))
            )
            yield pa.StructArray.from_arrays(
                [codes, distances.sum(axis=0)], ["code", "error"]
            )

    encoded_df = filter_valid_vectors(df, column).withColumn(
        result_col, encode_udf(_as_long_vector(df, column))
    )
    return encoded_df.withColumns(
        {name: col(result_col)[name] for name in ("code", "error")}
    ).drop(result_col)


def decode_vector(code: Column | str, codebooks: np.ndarray) -> Column:
    """Reconstruct the approximate vector from ``code``."""
    codebooks_lit = from_json(
        lit(json.dumps(codebooks.tolist())), "array<array<array<long>>>"
    )

    def lookup_centroid(codebook: Column, subspace_idx: Column) -> Column:
        return codebook[
            conv(F.hex(substring(code, subspace_idx + 1, 1)), 16, 10).cast("int")
        ]

    return flatten(transform(codebooks_lit, lookup_centroid))


def _as_long_vector(df: DataFrame, column: str) -> Column:
    if not isinstance(df.schema[column].dataType.elementType, IntegralType):
        raise TypeError(f"{column} must hold whole numbers; see in_whole_steps")
    return col(column).cast("array<long>").alias(VECTOR_COLUMN)


def _update_centroids(codebooks: np.ndarray, vectors: DataFrame) -> np.ndarray:
    broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(codebooks)
    totals = sum_partition_arrays(
        vectors, partial(_sum_by_centroid, broadcast_codebooks), _zero_totals(codebooks)
    )
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _zero_totals(codebooks: np.ndarray) -> np.ndarray:
    """Allocate a zeroed accumulator for each centroid's coordinate sums, followed by its count."""
    parts, size, subvector_dim = codebooks.shape
    return np.zeros((parts, size, subvector_dim + 1), np.int64)


def _sum_by_centroid(shared: Broadcast[np.ndarray], batches: Batches) -> np.ndarray:
    totals = _zero_totals(shared.value)
    for subvectors, assignments, _ in _assign_centroids(
        shared.value, (batch[VECTOR_COLUMN] for batch in batches)
    ):
        with_counts = np.pad(subvectors, [(0, 0), (0, 0), (0, 1)], constant_values=1)
        np.add.at(
            totals, (np.arange(len(subvectors))[:, None], assignments), with_counts
        )
    return totals


def _assign_centroids(
    codebooks: np.ndarray, batches: Iterator[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch's subvectors, nearest centroid indices and distances, reusing caches across batches."""
    caches = [GridCellCache(centroids) for centroids in codebooks]
    for vectors in batches:
        subvectors = _split_subvectors(vectors, len(codebooks), codebooks.shape[2])
        assignments, distances = zip(*map(GridCellCache.nearest, caches, subvectors))
        yield subvectors, np.array(assignments), np.array(distances)


def _split_subvectors(vectors: pa.Array, parts: int, subvector_dim: int) -> np.ndarray:
    """Split ``vectors`` into an array of shape ``(parts, num_vectors, subvector_dim)``."""
    matrix = vectors_to_matrix(vectors, parts * subvector_dim)
    return matrix.reshape(len(matrix), parts, subvector_dim).transpose(1, 0, 2).copy()
