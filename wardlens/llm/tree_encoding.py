"""Byte-level BPE encoding and decoding that distributes a long text across many tasks.

A long text is split recursively at its midpoint, so it need not contain whitespace. The leaves are
shuffled and encoded in parallel. Their ids are then merged back up the tree, re-encoding only a
window around each boundary.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
)

from wardlens.llm.arrays import sizes_to_offsets, segment_ids, places
from wardlens.llm.byte_bpe import get_byte_codec, require_byte_level
from wardlens.llm.documents import select_texts
from wardlens.llm.tasks import Batches, map_batches, rebatch_by_size
from wardlens.llm.tokens import TOKEN_ID, get_encoder, broadcast_tokenizer


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_size: int = 32_768,
    with_decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, identical to encoding the full text at once.

    Texts longer than ``leaf_size`` bytes are halved until no leaf exceeds that many characters.
    ``with_decoded`` adds a ``decoded`` column with the round-tripped text, in the same pass.

    Null or empty text yields empty ids. Each input row yields one output row, including duplicate
    rows and null or duplicate doc ids. Other columns are ignored. Empty input yields empty output.
    """
    if leaf_size < 1:
        raise ValueError("leaf_size must be at least 1")
    definition = _broadcast_byte_level_tokenizer(docs.sparkSession, tokenizer_path)
    output_ddl = "ids binary, decoded string" if with_decoded else "ids binary"
    texts = select_texts(docs)
    is_long = octet_length("text") > leaf_size
    short_encoded = map_batches(
        texts.filter(~is_long),
        partial(_encode_batches, definition, with_decoded),
        f"doc_id long, {output_ddl}",
    )

    key_ddl = "doc_id long, digest string"
    long_texts = texts.filter(is_long).select(
        "doc_id", sha2("text", 256).alias("digest"), "text"
    )
    leaves = map_batches(
        long_texts,
        partial(_split_into_leaves, leaf_size),
        f"{key_ddl}, leaf long, text string",
    )
    distinct_leaves = leaves.groupBy(*leaves.columns).agg(count("*").alias("copies"))
    encoded_leaves = map_batches(
        distinct_leaves,
        partial(_encode_batches, definition, False),
        f"{key_ddl}, leaf long, copies long, ids binary",
    )
    sorted_leaf_ids = sort_array(collect_list(struct("leaf", "ids")))["ids"].alias(
        "leaves"
    )
    leaves_by_doc = (
        encoded_leaves.groupBy("doc_id", "digest", "copies")
        .agg(sorted_leaf_ids)
        .drop("digest")
    )
    merged = map_batches(
        leaves_by_doc,
        partial(_join, definition, with_decoded),
        f"doc_id long, copies long, {output_ddl}",
    )
    long_encoded = merged.withColumn("copies", explode(sequence(lit(1), "copies")))
    return short_encoded.unionByName(long_encoded.drop("copies"))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from ``ids``, including special tokens.

    Null or empty ids yield an empty string. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ids = coalesce("ids", lit(b"")).alias("ids")
    return map_batches(
        encoded.select(col("doc_id").cast("long"), ids),
        partial(
            _decode_batches,
            _broadcast_byte_level_tokenizer(encoded.sparkSession, tokenizer_path),
        ),
        "doc_id long, text string",
    )


def _broadcast_byte_level_tokenizer(
    spark: SparkSession, tokenizer_path: str
) -> Broadcast[str]:
    definition = broadcast_tokenizer(spark, tokenizer_path)
    require_byte_level(definition.value)
    return definition


def _split_into_leaves(leaf_size: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches):
        leaves_by_doc = [_leaves(text, leaf_size) for text in batch["text"].to_pylist()]
        offsets = sizes_to_offsets([len(leaves) for leaves in leaves_by_doc])
        rows = batch.drop_columns("text").take(segment_ids(offsets))
        rows = rows.append_column("leaf", pa.array(places(offsets)))
        yield rows.append_column(
            "text", pa.array([leaf for leaves in leaves_by_doc for leaf in leaves])
        )


def _leaves(text: str, leaf_size: int) -> list[str]:
    if len(text) <= leaf_size:
        return [text]
    middle = len(text) // 2
    return _leaves(text[:middle], leaf_size) + _leaves(text[middle:], leaf_size)


def _encode_batches(
    definition: Broadcast[str], with_decoded: bool, batches: Batches
) -> Batches:
    for batch in rebatch_by_size(batches):
        ids = get_encoder(definition.value).encode(batch["text"])
        yield _with_ids(batch.drop_columns("text"), ids, definition, with_decoded)


def _join(definition: Broadcast[str], with_decoded: bool, batches: Batches) -> Batches:
    for batch in batches:
        codec = get_byte_codec(definition.value)
        merged = [
            codec.concatenate(
                [np.frombuffer(ids, TOKEN_ID) for ids in leaves.as_py()]
            ).tobytes()
            for leaves in batch["leaves"]
        ]
        ids = pa.array(merged, pa.binary())
        yield _with_ids(batch.drop_columns("leaves"), ids, definition, with_decoded)


def _decode_batches(definition: Broadcast[str], batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "ids"):
        texts = get_byte_codec(definition.value).decode(batch["ids"])
        yield batch.drop_columns("ids").append_column("text", texts)


def _with_ids(
    batch: pa.RecordBatch, ids: pa.Array, definition: Broadcast[str], with_decoded: bool
) -> pa.RecordBatch:
    batch = batch.append_column("ids", ids)
    if with_decoded:
        return batch.append_column(
            "decoded", get_byte_codec(definition.value).decode(ids)
        )
    return batch
