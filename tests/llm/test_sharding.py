import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    make_edge_case_docs,
    write_rows,
)
from tests.support.compare import row_multiset, make_df, physical_plan, rows
from wardlens.llm.numbering import add_row_numbers
from wardlens.llm.queries import shuffled_shards
from wardlens.llm.sharding import assign_shards, permute_index, write_shards


@pytest.mark.parametrize("total", [1, 2, 3, 64, 65, 1_000, 4_097])
def test_permutation_is_bijective(spark, total):
    permuted = rows(spark.range(total).select(permute_index(col("id"), total, seed=7)))
    assert sorted(permuted) == [(index,) for index in range(total)]


def test_permutation_is_uncorrelated_with_input_and_across_seeds(spark):
    permuted_df = spark.range(10_000).select(
        "id", *(permute_index(col("id"), 10_000, s) for s in (1, 2))
    )
    assert np.abs(np.corrcoef(np.array(rows(permuted_df)).T) - np.eye(3)).max() < 0.05


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df, total = add_row_numbers(session.range(5_000), [desc("id")], "number")
    assert total == 5_000 and numbered_df.filter("id + number = 4999").count() == total


def test_edge_case_rows_are_sharded_evenly_and_deterministically(spark):
    sharded_df = assign_shards(make_edge_case_docs(spark), shards=5)
    expected_slots = [(index % 5, index // 5) for index in range(len(EDGE_CASE_DOCS))]
    assert row_multiset(sharded_df.select("shard", "slot")) == Counter(expected_slots)
    assert row_multiset(
        sharded_df.filter("place = 'extra'").select("doc_id", "text")
    ) == Counter(EDGE_CASE_DOCS)
    assert row_multiset(
        assign_shards(make_edge_case_docs(spark).repartition(7), shards=5)
    ) == row_multiset(sharded_df)
    assert not re.search("Python|Arrow|SinglePartition", physical_plan(sharded_df))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_df(spark, [], DOCS_SCHEMA)).isEmpty()


def test_shard_is_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(99).toDF("doc_id"), shards=3), str(tmp_path / "out")
    )
    assert pq.read_table(tmp_path / "out" / "shard=1")["slot"].to_pylist() == list(
        range(33)
    )


def test_query_reports_sizes_and_checksums(spark, tmp_path):
    result_df = shuffled_shards(
        spark, write_rows(tmp_path, "documents", [(1, "é"), (2, None)], DOCS_SCHEMA)
    )
    assert sorted(rows(result_df.drop("shard"))) == [
        (1, 3, zlib.crc32("é".encode()), "rows", 0, None),
        (2, 1, 0, "rows", 0, None),
    ]


def reference_feistel(index, total):
    bits = max(2, (total - 1).bit_length())
    low_size = 2 ** (bits // 2)
    high_size = 2 ** (bits - bits // 2)
    while True:
        for round_key in range(1, 7):
            (high, low), round_hash = divmod(index, low_size), 42
            for value, size in ((0, 4), (round_key, 4), (low, 8)):
                round_hash = xxh64_intdigest(value.to_bytes(size, "little"), round_hash)
            index = low * high_size + (high ^ round_hash % high_size)
        if index < total:
            return index


def test_query_matches_reference_feistel_network(spark, tmp_path):
    docs = sorted(
        [*EDGE_CASE_DOCS[:5], *((i * i % 10_007 + 9, "é" * i) for i in range(300))]
    )
    expected = []
    for index, (doc_id, text) in enumerate(docs):
        data, (slot, shard) = (text or "").encode(), divmod(
            reference_feistel(index, len(docs)), 16
        )
        expected.append(
            (doc_id, len(data) + 1, zlib.crc32(data), "rows", shard, slot, None)
        )
    result_df = shuffled_shards(
        spark, write_rows(tmp_path, "documents", docs[::-1], DOCS_SCHEMA)
    )
    assert sorted(rows(result_df)) == expected
