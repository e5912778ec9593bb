"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing (Parlett, 1980).

By Sylvester's law of inertia, ``V - shift * I = L D L'`` has as many positive entries in ``D`` as
``V`` has eigenvalues above the shift. Bisection on that count isolates an eigenvalue, Rayleigh
quotient iteration refines it with cubic convergence, and two more counts verify its index.
``V`` is first reduced to tridiagonal form, so the factorization needs no pivoting.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
_MIN_PIVOT = np.finfo(float).tiny / _EPSILON

# Even plain bisection converges within this many iterations.
_MAX_ITERATIONS = 200


class EigenPair(NamedTuple):
    """An eigenvalue, its unit eigenvector, and the residual norm after each iteration."""

    value: float
    vector: np.ndarray
    residuals: list[float]


class Tridiagonal:
    """Householder tridiagonal form, in an orthonormal ``basis``, of a symmetric matrix of norm <= 1."""

    def __init__(self, symmetric: np.ndarray) -> None:
        reduced = symmetric.copy()
        self.basis = np.eye(len(symmetric))
        for row in range(1, len(reduced) - 1):
            reflector = reduced[row:, row - 1].copy()
            if np.linalg.norm(reflector[1:]) > _EPSILON**2:
                reflector[0] += math.copysign(np.linalg.norm(reflector), reflector[0])
                reflector /= np.linalg.norm(reflector)
                for submatrix in (reduced[row:], reduced.T[row:], self.basis.T[row:]):
                    submatrix -= 2 * np.outer(reflector, reflector @ submatrix)
        off_diagonal = np.diag(reduced, -1)
        self.matrix = (
            np.diag(np.diag(reduced))
            + np.diag(off_diagonal, -1)
            + np.diag(off_diagonal, 1)
        )
        self.tolerance = 16 * math.sqrt(len(reduced)) * _EPSILON
        self._entries = list(
            zip(np.diag(reduced).tolist(), [0.0, *(off_diagonal**2).tolist()])
        )

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above ``shift``, i.e. the positive pivots of ``L D L'``."""
        count, pivot = 0, 1.0
        for diagonal, off_diagonal_sq in self._entries:
            pivot = diagonal - shift - off_diagonal_sq / pivot
            if abs(pivot) < _MIN_PIVOT:
                pivot = -_MIN_PIVOT
            count += pivot > 0
        return int(count)

    def has_number(self, value: float, k: int, error_bound: float) -> bool:
        """Return whether the ``k``-th largest eigenvalue is within ``error_bound`` of ``value``."""
        return (
            self.count_above(value + error_bound)
            < k
            <= self.count_above(value - error_bound)
        )


def leading_eigenpairs(covariance: np.ndarray, count: int) -> list[EigenPair]:
    """Return up to ``count`` eigenpairs by descending eigenvalue, omitting numerically zero ones.

    Repeated eigenvalues get orthogonal eigenvectors. Each vector's largest-magnitude entry is positive.
    """
    norm = np.abs(covariance).sum(axis=1).max(initial=0)
    if not norm:
        return []
    tridiagonal = Tridiagonal(covariance / norm)
    pairs = []
    rank = tridiagonal.count_above(len(covariance) * tridiagonal.tolerance)
    for k in range(1, min(count, rank) + 1):
        prev_vectors = np.reshape(
            [pair.vector for pair in pairs], (-1, len(covariance))
        )
        pairs.append(
            _rayleigh_quotient_iteration(
                tridiagonal, k, *_bracket_eigenvalue(tridiagonal, k), prev_vectors
            )
        )
    return [
        EigenPair(norm * value, _normalize_sign(tridiagonal.basis @ vector), residuals)
        for value, vector, residuals in pairs
    ]


def _bracket_eigenvalue(tridiagonal: Tridiagonal, k: int) -> tuple[float, float]:
    """Bisect to an interval containing only the ``k``-th largest eigenvalue and any equal to it."""
    low = 0.0
    high = 1 + tridiagonal.tolerance
    n_above_low = tridiagonal.count_above(0.0)
    n_above_high = 0
    while n_above_low - n_above_high > 1 and high - low > 2 * _EPSILON:
        midpoint = (low + high) / 2
        if (n_above := tridiagonal.count_above(midpoint)) >= k:
            low, n_above_low = midpoint, n_above
        else:
            high, n_above_high = midpoint, n_above
    return low, high


def _rayleigh_quotient_iteration(
    tridiagonal: Tridiagonal, k: int, low: float, high: float, prev_vectors: np.ndarray
) -> EigenPair:
    """Find the ``k``-th eigenpair, restarting at the midpoint if the estimate leaves the bracket."""
    random_vector = partial(
        np.random.default_rng(k).standard_normal, prev_vectors.shape[1]
    )
    vector = random_vector()
    shift = (low + high) / 2
    residuals = []
    # Deflate the eigenvalues already found. Each adds rounding error, so the bound grows with k.
    deflated = tridiagonal.matrix - 2 * prev_vectors.T @ prev_vectors
    error_bound = k * tridiagonal.tolerance
    for _ in range(_MAX_ITERATIONS):
        vector = _orthonormalize(_solve_shifted(deflated, shift, vector), prev_vectors)
        product = tridiagonal.matrix @ vector
        value = float(vector @ product)
        residuals.append(float(np.linalg.norm(product - value * vector)))
        # A skipped eigenvalue would be left for a later k and would have to fit that error bound.
        skips_eigenvalue = tridiagonal.count_above(value + tridiagonal.tolerance) >= k
        is_confirmed = not skips_eigenvalue and tridiagonal.has_number(
            value, k, 2 * error_bound
        )
        has_converged = (
            not 2 * _EPSILON < residuals[-1] < min(residuals[:-1], default=math.inf)
        )
        if is_confirmed and has_converged and residuals[-1] <= error_bound:
            return EigenPair(value, vector, residuals)
        low, high = (
            (shift, high) if tridiagonal.count_above(shift) >= k else (low, shift)
        )
        accept_step = is_confirmed or low < value < high
        vector, shift = (
            (vector, value) if accept_step else (random_vector(), (low + high) / 2)
        )
    raise ArithmeticError(f"the counts did not confirm eigenvalue {k}")


def _solve_shifted(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray:
    """Solve ``(matrix - shift * I) x = vector``, perturbing the shift if the system is singular."""
    try:
        return np.linalg.solve(matrix - shift * np.eye(len(vector)), vector)
    except np.linalg.LinAlgError:
        return _solve_shifted(matrix, shift + 2 * _EPSILON, vector)


def _orthonormalize(vector: np.ndarray, prev_vectors: np.ndarray) -> np.ndarray:
    """Orthonormalize ``vector`` against ``prev_vectors``, projecting twice to correct for rounding."""
    vector = vector / np.abs(vector).max()
    for _ in range(2):
        vector = vector - prev_vectors.T @ (prev_vectors @ vector)
    return vector / np.linalg.norm(vector)


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    return vector * np.sign(vector[np.abs(vector).argmax()])
