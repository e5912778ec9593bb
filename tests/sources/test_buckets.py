"""Tests that bucketed lookups find every key and that scan size is independent of table size."""

import random

import pytest

from tests.support.compare import make_df, rows, rows_scanned
from wardlens.sources.buckets import BUCKET_COLUMN, KeyBuckets
from wardlens.sources.tables import StoredTable

KEY_BUCKETS = KeyBuckets("key", 18)

# Starting keys of three sources whose rows all map to the same bucket.
SOURCES = [-(2**40), 0, 2**40]


def make_keys_df(spark, keys):
    return make_df(spark, [(key,) for key in keys], "key long")


def stored(spark, folder, keys):
    table = StoredTable(spark, folder, [BUCKET_COLUMN], sort_by=["key"])
    return table.replace(
        KEY_BUCKETS.tag(make_keys_df(spark, keys)), rows_per_file=1_000
    )


@pytest.mark.parametrize("history", [2_000, 20_000])
def test_large_batch_scan_size_is_independent_of_table_size(spark, tmp_path, history):
    table = stored(
        spark,
        tmp_path,
        [start_key + n for start_key in SOURCES for n in range(history)],
    )
    latest_keys = [
        start_key + n for start_key in SOURCES for n in range(history - 600, history)
    ]
    candidates_df = KEY_BUCKETS.read_near(table, make_keys_df(spark, latest_keys))
    assert sorted(row.key for row in candidates_df.collect()) == latest_keys
    assert rows_scanned(candidates_df) == [3_000]


@pytest.mark.parametrize("count", [0, 3, 2_000])
def test_lookup_finds_keys_across_full_int64_range(spark, tmp_path, count):
    rng = random.Random(3)
    keys = [
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**37), 2**37) << 26 for _ in range(3_000)),
    ]
    candidates_df = KEY_BUCKETS.read_near(
        stored(spark, tmp_path, keys), make_keys_df(spark, keys[:count])
    )
    assert {key for key, _ in rows(candidates_df)} >= set(keys[:count])
