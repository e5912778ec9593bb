import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, sha2, unhex

from tests.llm import corpus
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, make_edge_case_docs
from tests.support.compare import row_multiset, make_df, rows
from wardlens.llm import exact_dedup, sql
from wardlens.llm.exact_dedup import (
    DedupHistory,
    build_index,
    extend_index,
    find_exact_duplicates,
)
from wardlens.llm.perfect_hash import PerfectHash
from wardlens.llm.queries import exact_duplicates
from wardlens.sources.folders import materialize

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "in_history"]


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(2**63, size=(size, 4)).astype(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 3.5 * size + 200


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_keeps_one_row_per_text_for_edge_cases(spark):
    actual = row_multiset(
        find_exact_duplicates(make_edge_case_docs(spark)).select(*RESULT_COLUMNS[:4])
    )
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 6, None, 2**62)]
    empty_text_rows = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    duplicate_rows = [(6, 6, 3, True), (6, 6, 3, False), (-(2**62), 6, 3, False)]
    assert actual == Counter(unique_rows + empty_text_rows + duplicate_rows)


def test_deduplicates_against_stored_history_and_within_batch(spark, tmp_path):
    history_rows = [(doc_id, f"old {doc_id % 500}") for doc_id in range(1_000)]
    build_index(make_df(spark, history_rows, DOCS_SCHEMA)).write.parquet(
        str(tmp_path / "index")
    )
    # Stale index entry: the canonical row for "old 1" was deleted from the history after indexing.
    history = DedupHistory(
        make_df(spark, history_rows, DOCS_SCHEMA).filter("doc_id != 501"),
        spark.read.parquet(str(tmp_path / "index")),
    )
    seen_rows = [(2_000, "old 0"), (2_001, "old 0"), (2_002, "old 1"), (502, "old 2")]
    unseen_rows = [(doc_id, f"new {doc_id // 2}") for doc_id in range(3_000, 3_400)]
    result_df = find_exact_duplicates(
        make_df(spark, seen_rows + unseen_rows, DOCS_SCHEMA), history
    )
    assert sorted(rows(result_df.select(*RESULT_COLUMNS))) == [
        (502, 502, 1, True, True),
        (2_000, 500, 2, False, True),
        (2_001, 500, 2, False, True),
        (2_002, 2_002, 1, True, False),
        *((doc_id, doc_id | 1, 2, doc_id % 2 == 1, False) for doc_id, _ in unseen_rows),
    ]


def test_query_matches_reference_grouping_with_history_hits_and_misses(spark, tmp_path):
    rng = random.Random(6)
    texts = [
        f"text {rng.randrange(300)}{rng.choice(['', '', ' '])}" for _ in range(900)
    ]
    docs = [
        *EDGE_CASE_DOCS[:5],
        *zip(rng.sample(range(10, 5_000), 1_300), texts + ["hot"] * 400),
    ]
    ids_by_text = {}
    for doc_id, text in docs:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    id_midpoint = (1 + max(doc_id for doc_id, _ in docs)) / 2
    expected = Counter(
        (
            doc_id,
            max(doc_ids),
            len(doc_ids),
            doc_id == max(doc_ids),
            sha256(text.encode()).hexdigest(),
            in_history,
        )
        for text, doc_ids in ids_by_text.items()
        for in_history in [max(doc_ids) > id_midpoint]
        for doc_id in doc_ids
    )
    assert {in_history for *_, kept, _, in_history in expected if not kept} == {
        True,
        False,
    }
    data_dir = corpus.write_rows(tmp_path, "documents", docs, DOCS_SCHEMA)
    assert row_multiset(exact_duplicates(spark, data_dir)) == expected


def test_extend_index_preserves_canonical_ids_and_adds_new_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_DIGESTS_PER_SHARD", 10)
    first_batch = make_df(spark, [(i, f"text {i}") for i in range(60)], DOCS_SCHEMA)
    second_batch = make_df(
        spark, [(100 + i, f"text {i // 2}") for i in range(240)], DOCS_SCHEMA
    )
    index_df = materialize(extend_index(build_index(first_batch), second_batch))
    assert rows(index_df.agg(F.max("shards"), F.sum(F.size("winners")))) == [(12, 120)]

    third_batch = make_df(
        spark, [(1_000 + i, f"text {i}") for i in range(130)], DOCS_SCHEMA
    )
    result_df = find_exact_duplicates(
        third_batch, DedupHistory(first_batch.union(second_batch), index_df)
    ).orderBy("doc_id")
    expected_keep_ids = [*range(60), *range(221, 340, 2), *range(1_120, 1_130)]
    assert rows(result_df.select("keep_id", "in_history")) == [
        (doc_id, doc_id < 1_000) for doc_id in expected_keep_ids
    ]


def test_hash_collision_does_not_drop_distinct_texts(spark, monkeypatch):
    length_digest = unhex(sha2(length("text").cast("string"), 256))
    monkeypatch.setattr(exact_dedup, "_digest", lambda: length_digest)
    result_df = find_exact_duplicates(
        make_df(spark, [(1, "ab"), (2, "cd"), (3, "ab"), (4, "cd")], DOCS_SCHEMA)
    )
    assert dict(rows(result_df.select("doc_id", "keep_id"))) == {1: 3, 2: 4, 3: 3, 4: 4}


def test_handles_empty_input_and_empty_history(spark):
    empty_df = make_df(spark, [], DOCS_SCHEMA)
    docs = make_df(spark, [(1, "a"), (2, "a")], DOCS_SCHEMA)
    assert find_exact_duplicates(empty_df).isEmpty()
    result_df = find_exact_duplicates(
        docs, DedupHistory(empty_df, build_index(empty_df))
    ).select(*RESULT_COLUMNS)
    assert sorted(rows(result_df)) == [(1, 2, 2, False, False), (2, 2, 2, True, False)]


def test_query_matches_reference_sql(spark, medium_data):
    result_df = exact_duplicates(spark, medium_data)
    corpus.assert_matches_duckdb(result_df, medium_data, sql.EXACT_DUPLICATES)
