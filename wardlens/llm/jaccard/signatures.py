"""Generate k-wise prefix signatures (Wang et al., "Local Similarity Search", 2016).

Tokens are grouped into classes by frequency. A rare token is a signature on its own. More frequent
tokens are hashed into buckets, and a signature is any combination of ``k`` tokens from one bucket,
which is far more selective.

A token adds to the prefix *coverage* if at least ``k - 1`` tokens precede it in its bucket. Up to
the first signature two sets share, the coverage of each is a lower bound on how many of its tokens
are missing from the other. A set that allows ``t`` missing tokens therefore extends its prefix until
the coverage is ``t + 1``. If it is too short for that, so is any matching set without a shared
signature, and both also index their standard single-token prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.llm.arrays import (
    sizes_to_offsets,
    splitmix64,
    flatten_numbers,
    segment_ids,
    places,
    run_offsets,
)
from wardlens.llm.tasks import Batches, map_batches, rebatch_by_size

# Tokens are indexed in pairs from a frequency of 2 ** 5, and in triples from 2 ** 10.
CLASS_LEVELS = (5, 10)

# The bucket count scales with set size, so long documents do not emit more signatures per token.
_TOKENS_PER_CELL = 8
_TOKENS_PER_BATCH = 200_000


class _TokenBatch(NamedTuple):
    """The flattened tokens of a batch of sets, with per-token metadata."""

    value: np.ndarray
    k: np.ndarray
    row: np.ndarray
    bounds: np.ndarray
    unshared: np.ndarray
    may_lack: np.ndarray


def compute_signatures(
    token_sets: DataFrame, percent: int, class_levels: tuple[int, ...]
) -> DataFrame:
    """Return each ``signature`` of each ``doc``, with the set ``size`` and a candidate size ``limit``.

    Two sets with a Jaccard similarity of at least ``percent`` percent share a signature for which
    neither set's size exceeds the other's limit.
    """
    signature_fn = partial(_generate_batch_signatures, percent, class_levels)
    return map_batches(
        token_sets, signature_fn, "signature long, doc long, size long, limit long"
    )


def _generate_batch_signatures(
    percent: int, class_levels: tuple[int, ...], batches: Batches
) -> Batches:
    for batch in rebatch_by_size(batches, "levels", _TOKENS_PER_BATCH):
        for token_sets, band, is_own_band in _split_by_size_band(batch, percent):
            tokens = _build_token_batch(token_sets, percent, class_levels)
            multi_token, is_short = _combination_signatures(tokens, band)
            single_token = _single_token_signatures(
                tokens, np.where(tokens.k == 1, is_own_band, is_short[tokens.row])
            )
            signature, row, num_missing = map(
                np.concatenate, zip(multi_token, single_token)
            )
            size = token_sets["size"].to_numpy()[row]
            yield pa.record_batch(
                {
                    "signature": signature.view(np.int64),
                    "doc": token_sets["doc"].take(row),
                    "size": size,
                    "limit": (size - num_missing) * (100 + percent) // percent - size,
                }
            )


def _split_by_size_band(
    token_sets: pa.RecordBatch, percent: int
) -> Iterator[tuple[pa.RecordBatch, int, bool]]:
    """Yield the sets that need signatures for each size band, and whether it is their own band.

    A pair uses the buckets of the smaller set's band, so each set is also emitted for every lower
    band that could contain a match.
    """
    size = token_sets["size"].to_numpy()
    own_band, min_band = (
        np.frexp(n)[1] - 1 for n in (size, _min_overlap(size, percent))
    )
    for band in range(min_band.min(), own_band.max() + 1):
        for is_own_band, mask in (
            (True, own_band == band),
            (False, (min_band <= band) & (band < own_band)),
        ):
            if mask.any():
                yield token_sets.filter(mask), band, is_own_band


def _min_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    return -(-size * percent // 100)


def _build_token_batch(
    token_sets: pa.RecordBatch, percent: int, class_levels: tuple[int, ...]
) -> _TokenBatch:
    levels, offsets = flatten_numbers(token_sets["levels"], np.uint8)
    size = token_sets["size"].to_numpy()
    row = segment_ids(offsets)
    return _TokenBatch(
        value=token_sets["tokens"].flatten().to_numpy().view(np.uint64),
        k=1 + np.searchsorted(class_levels, levels, side="right"),
        row=row,
        bounds=offsets,
        unshared=(size - np.diff(offsets))[row],
        may_lack=(size - _min_overlap(size, percent))[row],
    )


def _single_token_signatures(
    tokens: _TokenBatch, is_eligible: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the signature, row and preceding missing-token count of each eligible standard prefix token."""
    num_missing = tokens.unshared + places(tokens.bounds)
    mask = is_eligible & (num_missing <= tokens.may_lack)
    return tokens.value[mask], tokens.row[mask], num_missing[mask]


def _combination_signatures(
    tokens: _TokenBatch, band: int
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return the k-wise signatures of the extended prefixes, and a mask of sets too short for one.

    The signatures have the same format as those of :func:`_single_token_signatures`.
    """
    num_buckets = max(1, 2**band // _TOKENS_PER_CELL)
    bucket = (tokens.value % np.uint64(num_buckets)).view(np.int64)
    bucket += num_buckets * (tokens.row * tokens.k.max() + tokens.k - 1)
    bucket_order = np.argsort(bucket, kind="stable")
    rank_in_bucket = places(run_offsets(bucket[bucket_order]))
    adds_coverage = np.empty(len(bucket), bool)
    adds_coverage[bucket_order] = rank_in_bucket >= tokens.k[bucket_order] - 1
    coverage = sizes_to_offsets(adds_coverage)
    num_missing = tokens.unshared + coverage[:-1] - coverage[tokens.bounds[tokens.row]]
    is_short = (num_missing + adds_coverage <= tokens.may_lack)[tokens.bounds[1:] - 1]

    ends_signature = (adds_coverage & (num_missing <= tokens.may_lack))[bucket_order]
    values = tokens.value[bucket_order]
    signatures = [np.empty(0, np.uint64)]
    last_indices = [np.empty(0, np.int64)]
    for k in range(2, tokens.k.max() + 1):
        last_idx = first_idx = np.flatnonzero(
            ends_signature & (tokens.k[bucket_order] == k)
        )
        signature = values[last_idx] + np.uint64(band)
        for _ in range(k - 1):
            choice_offsets = sizes_to_offsets(rank_in_bucket[first_idx])
            source_idx = segment_ids(choice_offsets)
            last_idx = last_idx[source_idx]
            first_idx = first_idx[source_idx] - 1 - places(choice_offsets)
            signature = splitmix64(signature[source_idx]) + values[first_idx]
        signatures.append(signature)
        last_indices.append(bucket_order[last_idx])
    last_idx = np.concatenate(last_indices)
    return (
        np.concatenate(signatures),
        tokens.row[last_idx],
        num_missing[last_idx],
    ), is_short
