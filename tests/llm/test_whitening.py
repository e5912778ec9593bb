from itertools import pairwise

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
from tests.support.compare import make_df, rows
from wardlens.llm.queries import whitened_embeddings
from wardlens.llm.spectrum import Tridiagonal, leading_eigenpairs
from wardlens.llm.whitening import fit_whitening, whiten


def matrix_with_eigenvalues(eigenvalues, seed):
    """Return a symmetric matrix with the given eigenvalues. Seed 0 produces a diagonal matrix."""
    random_matrix = np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    orthogonal = np.linalg.qr(random_matrix)[0] if seed else np.eye(len(eigenvalues))
    return orthogonal @ np.diag(eigenvalues) @ orthogonal.T


# Equal, nearly equal, tiny and zero eigenvalues.
EDGE_CASE_EIGENVALUES = [
    0,
    1e-9,
    0.25,
    0.5,
    1 - 1e-14,
    1,
    1,
    1 + 1e-13,
    1 + 1e-10,
    1 + 1e-6,
    2,
    3,
]


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_EIGENVALUES), min_size=1, max_size=12),
    st.integers(0, 5),
)
def test_returns_eigenpairs_in_descending_order_for_any_spectrum(eigenvalues, seed):
    matrix = matrix_with_eigenvalues(eigenvalues, seed)
    pairs = leading_eigenpairs(matrix, len(eigenvalues))
    expected = sorted(filter(None, eigenvalues), reverse=True)
    assert [pair.value for pair in pairs] == pytest.approx(expected, abs=1e-11)
    eigenvectors = np.reshape([pair.vector for pair in pairs], (-1, len(eigenvalues)))
    assert np.allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(pairs)), rtol=0, atol=1e-12
    )
    assert np.allclose(
        matrix @ eigenvectors.T, eigenvectors.T * expected, rtol=0, atol=1e-11
    )


@pytest.mark.parametrize("step", [3e-15, 1e-14, 3e-14])
def test_finds_all_tightly_clustered_eigenvalues(step):
    for seed in range(60):
        eigenvalues = 1 + step * np.random.default_rng(seed).integers(-9, 10, 12)
        pairs = leading_eigenpairs(
            matrix_with_eigenvalues(eigenvalues, seed), len(eigenvalues)
        )
        assert [pair.value for pair in pairs] == pytest.approx(
            -np.sort(-eigenvalues), abs=4e-13
        )
        eigenvectors = np.array([pair.vector for pair in pairs])
        assert np.allclose(
            eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), rtol=0, atol=1e-12
        )


def test_inertia_counts_eigenvalues_and_rejects_wrong_index():
    eigenvalues = np.linspace(-0.9, 0.9, 10)
    tridiagonal = Tridiagonal(matrix_with_eigenvalues(eigenvalues, 1))
    shifts = np.linspace(-1, 1, 11)
    assert [tridiagonal.count_above(shift) for shift in shifts] == [
        sum(eigenvalues > s) for s in shifts
    ]
    assert [tridiagonal.has_number(0.7, index, 1e-9) for index in (1, 2, 3)] == [
        False,
        True,
        False,
    ]


def test_iteration_converges_cubically():
    for pair in leading_eigenpairs(matrix_with_eigenvalues(np.arange(1.0, 41), 2), 6):
        steps = [step for step in pairwise(pair.residuals) if step[0] < 1e-3]
        assert len(pair.residuals) <= 8 and steps
        assert all(after <= max(1e4 * before**3, 1e-15) for before, after in steps)


def test_query_matches_numpy_eigendecomposition_on_edge_case_and_random_rows(
    spark, tmp_path
):
    table = [*random_vectors(1, 300, 12), *edge_case_vectors(12)]
    table += [(key, table[0][1], 0) for key in range(1_000, 1_150)]
    valid_rows = quantize_valid_rows(table, 256)
    fit_vectors = np.array(sorted({x for _, x, _ in valid_rows}))
    covariance = np.cov(fit_vectors.T, bias=True)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(12)]
    )
    expected = [
        (
            (
                str(key),
                component,
                len(fit_vectors),
                int(((len(fit_vectors) * np.array(x) - fit_vectors.sum(0)) ** 2).sum()),
            ),
            (x - fit_vectors.mean(0))
            @ eigenvectors[:, -component]
            / np.sqrt(eigenvalues[-component]),
            eigenvalues[-component] / np.trace(covariance),
            0,
        )
        for key, x, _ in valid_rows
        for component in (1, 2, 3, 4)
    ]
    result = whitened_embeddings(
        spark, write_rows(tmp_path, "embeddings", table, EMBEDDINGS_SCHEMA)
    )
    result = [
        ((str(key), *exact_fields), w, e, error)
        for key, *exact_fields, w, e, error in rows(result)
    ]
    for row, expected_row in zip(sorted(result), sorted(expected), strict=True):
        assert row[0] == expected_row[0] and row[1:] == pytest.approx(
            expected_row[1:], abs=1e-10
        )


def test_large_mean_keeps_precision_and_other_columns_pass_through(spark):
    points = np.random.default_rng(2).normal(size=(200, 3)) * [3, 2, 1] + 1e9
    df = make_df(spark, [(list(point),) for point in points], "point array<double>")
    df = with_conflicting_columns(
        df.selectExpr("*", "1 AS pos", "2 AS col", "3 AS whitened")
    )
    result_df = whiten(df, fit_whitening(df, 3, "point"), "point")
    assert result_df.columns == df.columns
    whitened = np.array([vector for (vector,) in rows(result_df.select("whitened"))])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(3), atol=1e-6)


@pytest.mark.parametrize("distinct, components", [(0, 0), (1, 0), (3, 2)])
def test_drops_zero_variance_components(spark, tmp_path, distinct, components):
    table = [*random_vectors(3, distinct, 8) * 2, (9, None, None)]
    result_df = whitened_embeddings(
        spark, write_rows(tmp_path, "embeddings", table, EMBEDDINGS_SCHEMA)
    )
    assert len(result_df.collect()) == 2 * distinct * components


def test_deviation_is_null_on_long_overflow_and_mixed_dimensions_are_rejected(spark):
    df = make_df(
        spark, [([2**40, 0],), ([-(2**40), 0],), ([0, 3],)], "embedding array<long>"
    )
    deviation = fit_whitening(df, 1).deviation("embedding")
    assert rows(df.select(deviation)) == [(None,), (None,), (36,)]
    with pytest.raises(ValueError, match="from 1 to 2 entries"):
        fit_whitening(make_df(spark, [([1],), ([1, 2],)], "embedding array<long>"), 1)
