"""Read and write token ids as ORC files, one row per document in ascending ``doc_id`` order.

ORC stores the ids as one run-length-encoded integer stream per stripe. Spark reads the stripes of
a file in parallel, and a filter on ``doc_id`` skips stripes and row groups using their statistics
and Bloom filters.
"""

from __future__ import annotations

import json
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from wardlens.llm.arrays import flatten_numbers
from wardlens.llm.documents import text_hash, select_texts
from wardlens.llm.numbering import long_array_literal, partition_offsets
from wardlens.llm.tasks import Batches, map_batches, rebatch_by_size
from wardlens.llm.tokens import TOKEN_ID, get_encoder, broadcast_tokenizer
from wardlens.sources.folders import Folder

_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"

# Holds each partition's starting token offset. Written last, so it doubles as a success marker.
_START_OFFSETS_FILE = "_starts.json"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    stripe_bytes: int = 32 * 2**20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Encode every text with the ``tokenizer`` file, append ``end_id``, and write to a new ``path``.

    Null or empty text is encoded as just ``end_id``, and long texts are not truncated. Null ids sort
    first, rows with the same id are ordered by text hash, and duplicate rows are all written.
    Other columns are ignored. Empty input produces a dataset that reads back as empty.
    """
    spark = docs.sparkSession
    sort_keys = col("doc_id"), text_hash()
    sorted_df = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode = partial(_encode_batches, broadcast_tokenizer(spark, tokenizer), end_id)
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
    }
    tokens_df = map_batches(
        sorted_df.withColumn("part", spark_partition_id()), encode, _SCHEMA
    )
    tokens_df.write.options(**orc_options).orc(path)

    start_offsets = partition_offsets(
        spark.read.schema(_SCHEMA).orc(path), col("part"), F.sum("n_tokens")
    )
    Folder(spark, path).create_text(_START_OFFSETS_FILE, json.dumps(start_offsets))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    start_offsets = long_array_literal(
        json.loads(Folder(spark, path).read_text(_START_OFFSETS_FILE))
    )
    start = (start_offsets[col("part")] + col("start_in_part")).alias("start")
    return (
        spark.read.schema(_SCHEMA).orc(path).select("doc_id", start, "n_tokens", "ids")
    )


def compute_token_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace ``ids`` with its checksum, ``ids_crc32``, in the output of :func:`read_token_files`."""
    return map_batches(
        tokens_df,
        _checksum_batches,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def _encode_batches(
    definition: Broadcast[str], end_id: int, batches: Batches
) -> Batches:
    tokens_written = 0
    for batch in rebatch_by_size(batches):
        encoded = get_encoder(definition.value).encode(batch["text"], end_id)
        ids, offsets = flatten_numbers(encoded, TOKEN_ID)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": batch["part"],
                "start_in_part": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.astype(np.int32)
                ),
            }
        )
        tokens_written += len(ids)


def _checksum_batches(batches: Batches) -> Batches:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().astype(TOKEN_ID)
        offsets = batch["ids"].offsets.to_pylist()
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
