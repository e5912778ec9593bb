"""Quality filtering by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on high-quality target
text and one on the raw corpus. Each text is split into equal-length passages so that their
importance weights (likelihood ratios) are comparable. Sorting passages by descending log weight
plus Gumbel noise samples them without replacement in proportion to their weights. A document is
selected once half of its passages have been sampled, and sampling stops at ``k`` documents.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    xxhash64,
)

from wardlens.llm.arrays import (
    sizes_to_offsets,
    split_byte_runs,
    hash_values,
    splitmix64,
    segment_ids,
    places,
)
from wardlens.llm.documents import text_hash, select_texts
from wardlens.llm.numbering import add_row_numbers
from wardlens.llm.tasks import (
    Batches,
    sum_partition_arrays,
    map_batches,
    rebatch_by_size,
)
from wardlens.operators.joins import broadcast_if_small
from wardlens.sources.folders import materialize, materialize_with_cleanup

PASSAGE_TOKENS = 128

# Smoothing pseudocount: a bucket's target probability stays close to its raw probability until its
# observed or expected n-gram count in the target text reaches about this value.
_PRIOR_COUNT = 5.0

_SPACE, _LETTER, _MARK = range(3)
_BYTE_CLASSES = np.array(
    [
        _SPACE if b <= 32 else _LETTER if b > 127 or chr(b).isalnum() else _MARK
        for b in range(256)
    ]
)


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    buckets: int = 10_000,
    max_target_docs: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``log_weight``, ``gumbel_key``, ``rank`` and a ``kept`` flag for each row of ``docs``.

    The target model is fitted on a seeded sample of at most ``max_target_docs`` ids whose
    ``quality`` in ``labels`` is 1; the raw model is fitted on all of ``docs``. ``k`` rows are kept.
    By default, the fraction kept equals the positive rate among labelled rows, and all rows are
    kept if none is labelled. ``log_weight`` is the log-likelihood ratio of the full text.

    Null or blank texts have a log weight of 0, and long texts are not truncated. Labels that are
    null or match no document are ignored. Ties are broken by ``doc_id``, nulls first, and duplicate
    rows get distinct ranks. Other columns are ignored, and empty input gives an empty result.
    """
    labels = labels.select("doc_id", "quality").dropna().distinct()

    def build_selection() -> DataFrame:
        positive_ids = labels.filter(col("quality") == 1).select("doc_id")
        sampled_ids = positive_ids.orderBy(
            xxhash64(lit(seed), "doc_id"), "doc_id"
        ).limit(max_target_docs)
        target = select_texts(docs).join(
            broadcast_if_small(materialize(sampled_ids)), "doc_id", "left_semi"
        )
        weights = materialize(
            compute_importance_weights(docs, fit_log_ratios(target, docs, buckets))
        )
        return gumbel_top_k(
            weights, _estimate_sample_size(weights, labels) if k is None else k, seed
        )

    return materialize_with_cleanup(docs.sparkSession, build_selection)


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, buckets: int = 10_000
) -> np.ndarray:
    """Return the log ratio of ``target`` to ``raw`` probability for each n-gram bucket."""
    combined = select_texts(raw).withColumn("model", lit(0))
    combined = combined.union(select_texts(target).withColumn("model", lit(1)))
    raw_counts, target_counts = sum_partition_arrays(
        combined, partial(_count_ngrams, buckets), np.zeros((2, buckets), int)
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    ratios = (target_counts + _PRIOR_COUNT) / (
        target_counts.sum() * raw_probs + _PRIOR_COUNT
    )
    return np.log(ratios / (ratios @ raw_probs))


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_ngrams``, ``log_weight`` and ``passages`` per row.

    ``passages`` holds the log weight of each passage. The last passage covers the final
    ``PASSAGE_TOKENS`` tokens, so it may overlap the previous one. A shorter text is one passage.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)
    return map_batches(
        select_texts(docs).withColumn("text_hash", text_hash()),
        partial(_score_batches, model),
        "doc_id long, text_hash long, n_ngrams long, log_weight double, passages array<double>",
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Rank the output of :func:`compute_importance_weights` and flag the top ``k`` as ``kept``.

    A row's ``gumbel_key`` is the upper median of its passages' keys.
    """
    passage_keys = transform(
        "passages", lambda weight, idx: weight + _gumbel_noise(seed, idx)
    )
    median_key = sort_array(passage_keys)[shiftright(size("passages"), 1)]
    keyed = weights.withColumn("gumbel_key", median_key).drop("passages")
    ranked = add_row_numbers(
        keyed, [desc("gumbel_key"), "doc_id", "text_hash"], "rank"
    ).rows
    return ranked.withColumn("kept", col("rank") < k)


def _gumbel_noise(seed: int, passage_idx: Column) -> Column:
    """Derive Gumbel noise from a seeded hash of the passage, so task retries are deterministic."""
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text_hash", passage_idx), 12
    )
    return -log(-log((random_bits + 0.5) / 2**52))


def _estimate_sample_size(weights: DataFrame, labels: DataFrame) -> int:
    labelled = weights.join(labels, "doc_id")
    n_positive, n_labelled = labelled.agg(
        count_if(col("quality") == 1), count("*")
    ).first()
    return (
        math.ceil(weights.count() * n_positive / n_labelled)
        if n_labelled
        else weights.count()
    )


def _count_ngrams(buckets: int, batches: Batches) -> np.ndarray:
    counts = np.zeros(2 * buckets, np.int64)
    for batch in rebatch_by_size(batches):
        ngrams, offsets = _hashed_ngrams(batch["text"], buckets)
        flat_idx = ngrams + buckets * np.repeat(
            batch["model"].to_numpy(), np.diff(offsets)
        )
        counts += np.bincount(flat_idx.ravel(), minlength=len(counts))
    return counts


def _score_batches(model: Broadcast[np.ndarray], batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches):
        ngrams, offsets = _hashed_ngrams(batch["text"], len(model.value))
        log_ratios = model.value[ngrams].sum(axis=0)
        token_counts = np.diff(offsets)
        passage_offsets = sizes_to_offsets(
            np.maximum(1, -(-token_counts // PASSAGE_TOKENS))
        )
        row_idx = segment_ids(passage_offsets)
        ends = np.minimum(
            offsets[row_idx] + (places(passage_offsets) + 1) * PASSAGE_TOKENS,
            offsets[row_idx + 1],
        )
        weights = _segment_sums(
            log_ratios, np.maximum(ends - PASSAGE_TOKENS, offsets[row_idx]), ends
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_ngrams", pa.array(len(ngrams) * token_counts))
            .append_column(
                "log_weight",
                pa.array(_segment_sums(log_ratios, offsets[:-1], offsets[1:])),
            )
            .append_column(
                "passages",
                pa.ListArray.from_arrays(passage_offsets.astype(np.int32), weights),
            )
        )


def _segment_sums(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Sum each segment independently, so floating-point rounding does not depend on the batch."""
    sums = np.add.reduceat(
        np.append(values, 0), np.column_stack([starts, ends]).ravel()
    )[::2]
    return np.where(starts < ends, sums, 0)


def _hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each token, and per-text offsets.

    Tokens are runs of alphanumeric characters or of punctuation. A token equal to the one two
    positions earlier is replaced with a sentinel, so repetition becomes one frequent feature
    instead of many rare ones.
    """
    words, offsets = split_byte_runs(texts, _BYTE_CLASSES)
    tokens = hash_values(words)
    positions = places(offsets)
    tokens[(positions >= 2) & (tokens == np.roll(tokens, 2))] = 1
    bigrams = splitmix64(
        np.where(positions >= 1, np.roll(tokens, 1), 0) * np.uint64(3) + tokens
    )
    ngrams = np.stack([tokens, bigrams]) % np.uint64(buckets)
    return ngrams.view(np.int64), offsets
