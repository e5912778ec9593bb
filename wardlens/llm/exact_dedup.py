"""Exact deduplication against historical documents indexed by a minimal perfect hash.

The index is a table of small shards. Each has a perfect hash over its distinct SHA-256 digests,
and each slot stores the full digest and the id of its canonical document (the ``winner``). Lookups
compare the full digest, and a row is dropped as a duplicate of the history only after its text has
been compared byte for byte with the canonical document's. Texts not in the history are deduplicated
within the batch, and :func:`extend_index` then adds them to the index for the next batch.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    inline,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from wardlens.functions.records import make_struct
from wardlens.llm.arrays import flatten_numbers
from wardlens.llm.documents import text_hash, select_texts
from wardlens.llm.perfect_hash import PerfectHash
from wardlens.llm.tasks import ship_library, get_shuffle_partitions
from wardlens.operators.joins import broadcast_if_small, join_on
from wardlens.sources.folders import materialize, materialize_with_cleanup

_DIGESTS_PER_SHARD = 20_000
_DIGEST_BYTES = 32
_TEXT = ["digest", "text_hash"]
_INDEX = (
    "shard int, shards int, level_sizes array<long>, bits binary, digests binary, "
    "winners array<long>"
)
_LOOKED_UP = (
    "digest binary, text_hash long, last_id long, last_row long, group_size long, "
    "in_history boolean, winner long"
)


class DedupHistory(NamedTuple):
    """Previously seen documents and their index from :func:`build_index`."""

    docs: DataFrame
    index: DataFrame


def build_index(docs: DataFrame) -> DataFrame:
    """Build an index of the distinct texts in ``docs`` that can be stored as a regular table."""
    return _build_sharded_index(_compute_fingerprints(docs))


def extend_index(index: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``index`` extended with the new texts in ``docs``, without reading historical texts.

    Indexed texts keep their canonical id. The shard count scales with the number of digests, so
    each shard stays small.
    """
    existing_entries = index.select(inline(transform("winners", _slot_to_struct)))
    new_entries = _with_digests(docs).select(
        "digest", "doc_id", lit(False).alias("is_known")
    )
    canonical_id = F.max(struct("is_known", "doc_id"))["doc_id"].alias("doc_id")
    return _build_sharded_index(
        materialize(
            existing_entries.union(new_entries).groupBy("digest").agg(canonical_id)
        )
    )


def find_exact_duplicates(
    docs: DataFrame, history: DedupHistory | None = None
) -> DataFrame:
    """Return each row's canonical id (``keep_id``), ``group_size`` and ``kept`` flag.

    For a text that is ``in_history``, the canonical id is its largest id in the history. For any
    other text it is the largest id in ``docs``, as it is when the canonical document was deleted
    from the history or changed after indexing. ``group_size`` is the number of rows in ``docs`` with
    the text, and ``text_sha256`` is its digest. If ``history`` is omitted, the upper half of the id
    range is used instead and all rows are looked up in it, so each text keeps its largest id.

    Texts are compared in full without normalization, treating null as empty. Null ids sort lowest.
    Among rows with the same id and text, at most one is kept. Other columns are ignored, and empty
    input produces empty output.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _resolve_duplicates(docs, history)
    )


def _resolve_duplicates(docs: DataFrame, history: DedupHistory | None) -> DataFrame:
    fingerprints = _compute_fingerprints(docs)
    history = history or DedupHistory(
        docs, materialize(_build_sharded_index(_filter_upper_id_range(fingerprints)))
    )
    groups = materialize(_look_up(fingerprints, history.index))
    groups = join_on(
        groups, _find_hash_collisions(docs, groups, history.docs), _TEXT, "left"
    )

    in_history = col("in_history") & isnull("refuted")
    keep_id = when(in_history, col("winner")).otherwise(col("last_id")).alias("keep_id")
    resolved_groups = groups.select(
        *_TEXT, keep_id, "group_size", "last_row", in_history.alias("in_history")
    )
    # Once materialized, both sides are shuffled only for this join, so skewed keys can be split.
    return join_on(fingerprints, materialize(resolved_groups), _TEXT).select(
        "doc_id",
        "keep_id",
        "group_size",
        ((col("row") == col("last_row")) & equal_null("doc_id", "keep_id")).alias(
            "kept"
        ),
        lower(F.hex("digest")).alias("text_sha256"),
        "in_history",
        "text_hash",
    )


def _filter_upper_id_range(rows: DataFrame) -> DataFrame:
    min_id, max_id = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    return rows.filter(col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2)


def _slot_to_struct(winner: Column, slot: Column) -> Column:
    digest = substring("digests", slot * _DIGEST_BYTES + 1, _DIGEST_BYTES)
    return make_struct(digest=digest, doc_id=winner, is_known=True)


def _digest() -> Column:
    return unhex(sha2("text", 256))


def _with_digests(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumns(
        {"digest": _digest(), "text_hash": text_hash()}
    )


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    with_row_ids = _with_digests(docs).withColumn("row", monotonically_increasing_id())
    return materialize(with_row_ids.drop("text"))


def _shard_id(shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(shards)).cast("int")


def _build_sharded_index(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    ship_library(spark)
    num_shards = max(
        get_shuffle_partitions(spark), math.ceil(rows.count() / _DIGESTS_PER_SHARD)
    )
    canonical_ids = rows.groupBy("digest").agg(F.max("doc_id").alias("winner"))
    by_shard = canonical_ids.withColumn("shard", _shard_id(num_shards)).groupBy("shard")
    return by_shard.applyInArrow(lambda table: _build_shard(table, num_shards), _INDEX)


def _look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its canonical id (``winner``) if it is indexed."""
    ship_library(rows.sparkSession)
    (num_shards,) = index.select("shards").first() or [1]
    last_record = F.max(struct("doc_id", "row"))
    groups = rows.groupBy(*_TEXT).agg(
        last_record["doc_id"].alias("last_id"),
        last_record["row"].alias("last_row"),
        count("*").alias("group_size"),
    )
    by_shard = groups.withColumn("shard", _shard_id(num_shards)).groupBy("shard")
    return by_shard.cogroup(index.groupBy("shard")).applyInArrow(
        _search_shard, _LOOKED_UP
    )


def _find_hash_collisions(
    docs: DataFrame, groups: DataFrame, history_docs: DataFrame
) -> DataFrame:
    """Find index matches that would drop a row although the canonical text differs or is missing."""
    would_drop_row = (col("group_size") > 1) | ~equal_null("last_id", "winner")
    candidates = groups.filter(col("in_history") & would_drop_row).select(
        *_TEXT, "winner"
    )
    candidates = broadcast_if_small(candidates)
    candidate_texts = join_on(
        _with_digests(docs).drop("doc_id"), candidates, _TEXT
    ).distinct()
    canonical_texts = select_texts(history_docs).withColumnRenamed("doc_id", "winner")
    canonical_texts = join_on(canonical_texts, candidates, ["winner"], "left_semi")
    mismatches = join_on(
        candidate_texts, canonical_texts, ["winner", "text"], "left_anti"
    )
    return mismatches.select(*_TEXT).distinct().withColumn("refuted", lit(True))


def _build_shard(winners: pa.Table, shards: int) -> pa.Table:
    keys = _digests_to_keys(winners["digest"])
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    canonical_ids = winners["winner"].combine_chunks().take(slot_order)
    return pa.table(
        {
            "shard": winners["shard"].slice(0, 1),
            "shards": pa.array([shards], pa.int32()),
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [keys[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays([0, len(keys)], canonical_ids),
        }
    )


def _search_shard(groups: pa.Table, shard: pa.Table) -> pa.Table:
    found = np.zeros(len(groups), bool)
    canonical_ids = pa.nulls(len(groups), pa.int64())
    if len(shard):
        keys = _digests_to_keys(groups["digest"])
        slots = PerfectHash(
            shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
        ).slots(keys)
        found = (slots >= 0) & (_digests_to_keys(shard["digests"])[slots] == keys).all(
            axis=1
        )
        canonical_ids = shard["winners"][0].values.take(pa.array(slots, mask=~found))
    result = groups.drop_columns("shard").append_column("in_history", pa.array(found))
    return result.append_column("winner", canonical_ids)


def _digests_to_keys(digests: pa.ChunkedArray) -> np.ndarray:
    """Convert 32-byte digests to rows of four unsigned 64-bit integers."""
    return flatten_numbers(digests, np.dtype("<u8"))[0].reshape(-1, 4)
