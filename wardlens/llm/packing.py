"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

Spark computes a histogram of chunk lengths. The packing plan for that histogram determines which
lengths share each sequence, and each chunk is assigned a slot by its rank among chunks of the same
length.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from wardlens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_numbers,
    segment_ids,
    places,
)
from wardlens.llm.configurations import Configuration, plan_sequences
from wardlens.llm.documents import select_texts, unique_column_name
from wardlens.llm.numbering import add_row_numbers
from wardlens.llm.tasks import Batches, map_batches, rebatch_by_size
from wardlens.llm.tokens import TOKEN_ID, get_encoder, broadcast_tokenizer
from wardlens.session import RELEASE_SHUFFLES, settings
from wardlens.sources.folders import RollingCheckpoint, materialization_scope

_RUN_FIELDS = ["length", "sequence", "offset", "each", "first", "end"]

# Token IDs use only a few of their 32 bits, and the default codec compresses them poorly.
_ZSTD_WRITE_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of up to ``capacity`` tokens.

    Return one row per chunk with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only
    documents over ``capacity`` tokens are split, and all chunks but the last are full. Null or empty
    text yields one chunk containing only ``end_id``. Duplicate rows and rows with a null ID are
    processed like any other. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    chunk_fn = partial(
        _chunk_batches,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        end_id,
        capacity,
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_texts(docs), chunk_fn, schema)


def pack(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Only ``length`` is required, and it must be between 1 and ``capacity``. Other columns pass
    through unless an output column overwrites them. Chunks of equal length are ordered by row hash,
    so the result is deterministic. Empty input gives empty output.
    """
    row_num_col = unique_column_name(chunks, "number")
    run_col = unique_column_name(chunks, "run")
    checkpoint = RollingCheckpoint()
    hashed_df = checkpoint.store(
        chunks.withColumn(row_num_col, xxhash64(to_json(struct("*"))))
    )
    # The plan is small enough to broadcast: a few configurations per length, regardless of chunk count.
    runs_df = chunks.sparkSession.createDataFrame(
        _build_placement_runs(plan_sequences(_length_histogram(hashed_df, capacity)))
    )
    runs_df = broadcast(runs_df.select(struct("*").alias(run_col)))
    numbered_df = add_row_numbers(hashed_df, ["length", row_num_col], row_num_col).rows
    checkpoint.discard()

    length = col("length")
    chunks_per_sequence = col(run_col)["each"]
    rank = col(row_num_col) - col(run_col)["first"]
    join_condition = (
        (length == col(run_col)["length"])
        & (rank >= 0)
        & (col(row_num_col) < col(run_col)["end"])
    )
    return (
        numbered_df.join(runs_df, join_condition)
        .withColumn(
            "sequence_id",
            col(run_col)["sequence"] + call_function("div", rank, chunks_per_sequence),
        )
        .withColumn(
            "offset", col(run_col)["offset"] + rank % chunks_per_sequence * length
        )
        .drop(row_num_col, run_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` in offset order, collecting chunk metadata in ``pieces``."""
    metadata = struct("*").dropFields("sequence_id", "ids").alias("about")
    parts_df = packed_df.select(
        "sequence_id", struct("offset", "ids", metadata).alias("part")
    )
    parts_df = parts_df.groupBy("sequence_id").agg(
        sort_array(collect_list("part")).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return parts_df.select(
        "sequence_id", ids.alias("ids"), col("parts.about").alias("pieces")
    )


def write_packed_sequences(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> None:
    """Tokenize, pack and assemble ``docs``, and write the sequences as Parquet to a new ``path``.

    ``ids`` holds little-endian unsigned 32-bit integers, and ``pieces`` gives a trainer the
    document boundaries. Edge cases are handled as in :func:`tokenize_into_chunks`.
    """
    with settings(
        docs.sparkSession, RELEASE_SHUFFLES | _ZSTD_WRITE_CONF
    ), materialization_scope():
        assemble_sequences(
            pack(tokenize_into_chunks(docs, tokenizer_path, end_id, capacity), capacity)
        ).write.parquet(path)


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Invert :func:`assemble_sequences`, returning one row per chunk with its slice of ``ids``."""
    byte_offset, byte_length = (
        (col(name) * TOKEN_ID.itemsize).cast("int") for name in ("offset", "length")
    )
    chunks = sequences.select("sequence_id", "ids", inline("pieces"))
    return chunks.withColumn("ids", substring("ids", byte_offset + 1, byte_length))


def _chunk_batches(
    definition: Broadcast[str], end_id: int, capacity: int, batches: Batches
) -> Batches:
    for batch in rebatch_by_size(batches):
        encoded = get_encoder(definition.value).encode(batch["text"], end_id)
        ids, doc_offsets = flatten_numbers(encoded, TOKEN_ID)
        doc_chunk_offsets = sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
        row_idx = segment_ids(doc_chunk_offsets)
        chunk_idx = places(doc_chunk_offsets)
        token_offsets = np.append(doc_offsets[row_idx] + chunk_idx * capacity, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": np.diff(token_offsets),
                "ids": to_binary_array(ids, token_offsets),
            }
        )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length"))
    counts = dict(chunks.groupBy(length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def _build_placement_runs(plan: Counter[Configuration]) -> pa.Table:
    """Build a lookup table that maps ranges of chunk row numbers to sequence slots.

    A run covers the chunks numbered ``[first, end)``, which all have the same ``length``. They fill
    consecutive sequences starting at ``sequence``, with ``each`` adjacent chunks per sequence
    starting at ``offset``.
    """
    runs, sequence_id = [], 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, chunks_per_sequence in configuration:
            runs.append(
                (
                    length,
                    sequence_id,
                    offset,
                    chunks_per_sequence,
                    chunks_per_sequence * num_sequences,
                )
            )
            offset += chunks_per_sequence * length
        sequence_id += num_sequences
    *columns, run_sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    run_offsets = sizes_to_offsets(run_sizes)
    return pa.table([*columns, run_offsets[:-1], run_offsets[1:]], _RUN_FIELDS)
