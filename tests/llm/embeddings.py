"""Small embedding datasets for tests."""

import math

import numpy as np

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def random_vectors(seed, count, dimension):
    """Generate rows clustered around a few centroids, with shuffled IDs and some null labels."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(0.1, 0.2, (5, dimension))
    vectors = centroids[rng.integers(5, size=count)] + rng.normal(
        0, 0.1, (count, dimension)
    )
    return [
        (int(vec_id), vector.tolist(), int(vec_id % 4) or None)
        for vec_id, vector in zip(rng.permutation(count), vectors.astype(np.float32))
    ]


def edge_case_vectors(dimension):
    """Return rows with invalid vectors, null and duplicate IDs, duplicate rows and signed zeros."""
    invalid_vectors = [
        [value] + [0.5] * (dimension - 1)
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        *((-i, vector, 1) for i, vector in enumerate([None, [], *invalid_vectors], 10)),
        (None, [0.25] * dimension, None),
        *[(-1, [-0.125] * dimension, 2)] * 3,
        (-1, [0.0] * dimension, 2),
        (2**62, [-0.0] * dimension, 3),
    ]


def quantize_valid_rows(rows, scale):
    """Drop rows with invalid vectors and quantize the rest as ``floor(scale * value)``."""
    return [
        (vec_id, tuple(math.floor(scale * value) for value in vector), label)
        for vec_id, vector, label in rows
        if vector
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
