"""Build the token sets used by the similarity join.

Every token in the input texts is counted exactly. A token that occurs in only one text cannot
match, so each set retains only its shared tokens, and sets with too few of them are dropped. Each
block looks up each of its distinct tokens only once, which avoids hot keys.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    hash_range_ids,
    flatten_numbers,
    segment_ids,
)
from wardlens.llm.blocks import DocumentBlocks, build_routing_table, compute_num_blocks
from wardlens.llm.jaccard.screening import passes_overlap_filter
from wardlens.llm.jaccard.shingles import BYTES_PER_BATCH, shingle_sets
from wardlens.llm.tasks import rebatch_by_size


def build_shared_token_sets(
    texts: DataFrame, total_tokens: int, width: int, percent: int
) -> DataFrame:
    """Return each ``doc`` that shares at least ``percent`` of its ``size`` tokens with other docs.

    ``total_tokens`` is the sum of the input set sizes. ``tokens`` holds the shared tokens, rarest
    first, and ``levels`` holds one byte per token: ``floor(log2(count))``. Sorting by level and
    then token gives a global order across all sets.
    """
    blocks = DocumentBlocks(
        texts.select("doc", "text"),
        compute_num_blocks(texts.sparkSession, total_tokens),
    )
    counts = blocks.map(
        partial(_count_block_tokens, width, blocks.count),
        "shard int, block int, tokens binary, counts binary",
    )
    levels = blocks.answer(
        counts, _merge_shard_counts, "shard int, block int, levels binary"
    )
    schema = "doc long, size long, tokens array<long>, levels binary"
    return blocks.map(partial(_collect_shared_tokens, width, percent), schema, levels)


def _shingle_block(block: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    batches = rebatch_by_size([block], size=BYTES_PER_BATCH)
    tokens, offsets = zip(*(shingle_sets(batch["text"], width) for batch in batches))
    return np.concatenate(tokens), sizes_to_offsets(
        np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
    )


def _count_block_tokens(width: int, shards: int, block: pa.RecordBatch) -> pa.Table:
    tokens, counts = np.unique(_shingle_block(block, width)[0], return_counts=True)
    requests, offsets = build_routing_table(block, hash_range_ids(tokens, shards))
    requests = requests.append_column("tokens", to_binary_array(tokens, offsets))
    return requests.append_column(
        "counts", to_binary_array(counts.astype(np.int32), offsets)
    )


def _merge_shard_counts(asked: pa.Table) -> pa.Table:
    tokens, offsets = flatten_numbers(asked["tokens"], np.uint64)
    _, inverse = np.unique(tokens, return_inverse=True)
    counts = np.bincount(inverse, flatten_numbers(asked["counts"], np.int32)[0])
    levels = to_binary_array(np.log2(counts).astype(np.uint8)[inverse], offsets)
    return asked.select(["shard", "block"]).append_column("levels", levels)


def _collect_shared_tokens(
    width: int, percent: int, block: pa.RecordBatch, answers: pa.Table
) -> pa.Table:
    tokens, offsets = _shingle_block(block, width)
    # Tokens are range-partitioned, so responses in shard order align with the sorted unique tokens.
    _, inverse = np.unique(tokens, return_inverse=True)
    levels = flatten_numbers(answers.sort_by("shard")["levels"], np.uint8)[0][inverse]
    row_idx = segment_ids(offsets)
    shared_counts = np.bincount(row_idx[levels > 0], minlength=block.num_rows)
    is_candidate = passes_overlap_filter(shared_counts, np.diff(offsets), percent)

    token_mask = (levels > 0) & is_candidate[row_idx]
    tokens = tokens.view(np.int64)[token_mask]
    levels = levels[token_mask]
    order = np.lexsort([tokens, levels, row_idx[token_mask]])
    shared_offsets = sizes_to_offsets(shared_counts[is_candidate])
    return (
        pa.table({"doc": block["doc"], "size": np.diff(offsets)})
        .filter(is_candidate)
        .append_column(
            "tokens",
            pa.ListArray.from_arrays(shared_offsets.astype(np.int32), tokens[order]),
        )
        .append_column("levels", to_binary_array(levels[order], shared_offsets))
    )
