from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns, write_rows
from tests.llm.embeddings import (
    EMBEDDINGS_SCHEMA,
    edge_case_vectors,
    random_vectors,
    quantize_valid_rows,
)
from tests.support.compare import row_multiset, make_df, rows
from wardlens.llm.grid_cells import GridCellCache
from wardlens.llm.product_codes import decode_vector, encode_vectors, fit_codebooks
from wardlens.llm.queries import vector_codes
from wardlens.llm.vectors import quantize_vectors


def brute_force_nearest(points, centroids):
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def brute_force_codes(table):
    valid_rows = sorted(
        quantize_valid_rows(table, 1024),
        key=lambda row: (row[0] is None, row[0] or 0, row[1]),
    )
    assignments, errors, codebook_values = [], 0, []
    for subvectors in np.hsplit(np.array([x for _, x, _ in valid_rows]), 4):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            nearest, _ = brute_force_nearest(subvectors, centroids)
            for cluster in set(nearest):
                centroids[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        nearest, distance = brute_force_nearest(subvectors, centroids)
        assignments.append(nearest.tolist())
        errors += distance
        codebook_values += centroids.ravel().tolist()
    error_by_label = Counter()
    for (*_, label), error in zip(valid_rows, errors.tolist()):
        error_by_label[label] += error
    digest = sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    return Counter(
        (key, bytes(code).hex(), error, error_by_label[label], digest)
        for (key, _, label), code, error in zip(
            valid_rows, zip(*assignments), errors.tolist()
        )
    )


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 1_000),
    st.integers(1, 5),
    st.sampled_from([2, 20, 10**6]),
    st.sampled_from([None, 1, 2, 7, 1_000]),
    st.sampled_from([1, 16, 500]),
)
def test_grid_cache_matches_brute_force_search(
    seed, dim, max_abs, cell_size, max_cells
):
    rng = np.random.default_rng(seed)
    centroids, points = (
        rng.integers(-max_abs, max_abs, (n, dim)) for n in (1 + seed % 40, 60)
    )
    cache = GridCellCache(centroids, cell_size, max_cells)
    for _ in range(2):
        assert np.array_equal(
            cache.nearest(points), brute_force_nearest(points, centroids)
        )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 1_000),
    st.sampled_from([1, 2, 3, 16]),
    st.sampled_from([2, 20, 10**8]),
    st.sampled_from([None, 1, 2, 7]),
    st.sampled_from([0, -(2**60)]),
)
def test_cell_keeps_exactly_the_non_dominated_centroids(
    seed, dim, max_abs, cell_size, offset
):
    rng = np.random.default_rng(seed)
    # Tight, widely separated clusters produce near ties that floating point cannot distinguish from exact ties.
    clusters = offset + rng.integers(-max_abs, max_abs, (3, dim))
    centroids, points = rng.choice(clusters, (2, 40)) + rng.integers(
        -4, 5, (2, 40, dim)
    )
    cache = GridCellCache(centroids, cell_size)
    low = (points // cache.side * cache.side)[:, None]
    high = low + cache.side - 1
    min_distances = ((np.clip(centroids, low, high) - centroids) ** 2).sum(axis=2)
    max_distances = np.maximum((low - centroids) ** 2, (high - centroids) ** 2).sum(
        axis=2
    )
    expected = min_distances <= max_distances.min(axis=1, keepdims=True)
    assert np.array_equal(cache.not_dominated(points // cache.side), expected)
    assert np.array_equal(cache.nearest(points), brute_force_nearest(points, centroids))


def test_cell_bounds_are_computed_once_and_prune_most_centroids():
    rng = np.random.default_rng(1)
    cache = GridCellCache(rng.integers(1_000, size=(256, 2)))
    cache.nearest(rng.integers(1_000, size=(200_000, 2)))
    assert cache.cells_bounded <= (1_000 // cache.side + 1) ** 2 < 200_000 / 5
    assert cache.distances_measured < 2 * 200_000


def test_raises_when_distance_overflows_long():
    with pytest.raises(OverflowError):
        GridCellCache(np.array([[0], [5]])).nearest(np.array([[2**40]]))


@pytest.mark.parametrize("count", [3, 900])
def test_query_matches_brute_force_on_edge_case_and_random_rows(spark, tmp_path, count):
    table = [*random_vectors(count, count, 12), *edge_case_vectors(12)]
    table += [(key, table[0][1], 7) for key in range(1_000, 1_000 + count // 2)]
    result_df = vector_codes(
        spark, write_rows(tmp_path, "embeddings", table, EMBEDDINGS_SCHEMA)
    )
    assert row_multiset(result_df) == brute_force_codes(table)


def test_codebooks_are_partition_independent_and_reconstruction_error_is_exact(spark):
    df = quantize_vectors(
        make_df(spark, random_vectors(5, 200, 6), EMBEDDINGS_SCHEMA), 100
    )
    df = with_conflicting_columns(df.selectExpr("*", "0 AS code", "0 AS error"))
    codebooks = fit_codebooks(df, parts=3, size=150, rounds=2)
    assert np.array_equal(codebooks, fit_codebooks(df.repartition(5), 3, 150, 2))

    encoded_df = encode_vectors(df, codebooks)
    assert encoded_df.columns == df.columns
    decoded_df = encoded_df.select(
        "embedding", decode_vector("code", codebooks), "error"
    )
    for vector, reconstructed, error in rows(decoded_df):
        assert (np.subtract(vector, reconstructed) ** 2).sum() == error


@pytest.mark.parametrize("table", [[], [(1, None, 1)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, table):
    assert not vector_codes(
        spark, write_rows(tmp_path, "embeddings", table, EMBEDDINGS_SCHEMA)
    ).collect()


def test_rejects_non_integer_vectors_and_uneven_subvectors(spark):
    df = make_df(spark, random_vectors(6, 5, 6), EMBEDDINGS_SCHEMA)
    with pytest.raises(TypeError, match="whole numbers"):
        fit_codebooks(df, parts=3)
    with pytest.raises(ValueError, match="4 equal parts"):
        fit_codebooks(quantize_vectors(df, 100), parts=4)
