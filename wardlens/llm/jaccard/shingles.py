"""Compute the distinct word shingles of a batch of texts, hashed to 64-bit tokens."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.arrays import (
    IS_WORD_BYTE,
    sizes_to_offsets,
    split_byte_runs,
    hash_values,
    splitmix64,
    places,
)

# Shingling uses about 50 bytes of memory per byte of text, so keep batches small.
BYTES_PER_BATCH = 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens in one flat array, along with per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
    and a blank text yields none.
    """
    words, word_offsets = split_byte_runs(pc.ascii_lower(texts), IS_WORD_BYTE)
    word_hashes = hash_values(words)
    positions = places(word_offsets)
    word_counts = np.diff(word_offsets)
    words_remaining = np.repeat(word_counts, word_counts) - positions
    window_hashes = word_hashes.copy()
    for shift in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes[:-shift] += word_hashes[shift:] * (
            words_remaining[:-shift] > shift
        )
    is_shingle = (words_remaining >= width) | (positions == 0)
    return _deduplicate_segments(
        splitmix64(window_hashes[is_shingle]),
        sizes_to_offsets(is_shingle)[word_offsets],
    )


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each segment of ``values`` in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values


def _deduplicate_segments(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    tokens = sort_segments(tokens, offsets)
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    return tokens[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]
