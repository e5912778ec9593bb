import random
import zlib
from collections import Counter
from itertools import accumulate, groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    reference_token_ids,
    make_edge_case_docs,
    generate_prose,
    tokenizer_path,
)
from tests.support.compare import row_multiset, make_df, rows
from wardlens.llm.configurations import (
    best_fit_decreasing,
    solve_knapsack,
    plan_sequences,
)
from wardlens.llm.packing import (
    assemble_sequences,
    tokenize_into_chunks,
    pack,
    unpack_sequences,
)
from wardlens.llm.queries import WORD_TOKENIZER, packed_sequences


def expected_chunks(docs, capacity):
    doc_ids, texts = zip(*docs)
    for doc_id, token_ids in zip(doc_ids, reference_token_ids(WORD_TOKENIZER, texts)):
        token_ids = np.array([*token_ids, 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def assert_contiguous(packed_df, capacity):
    placements = sorted(rows(packed_df.select("sequence_id", "offset", "length")))
    for _, chunks in groupby(placements, key=lambda placement: placement[0]):
        _, offsets, lengths = zip(*chunks)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 0, 1, 3, 50, 10**12]), min_size=1, max_size=24))
def test_plan_meets_demand_exactly_within_capacity(counts):
    planned_counts = [0] * (len(counts) + 1)
    for configuration, n_sequences in plan_sequences(np.array([0, *counts])).items():
        assert n_sequences > 0 and 0 < sum(
            length * n for length, n in configuration
        ) <= len(counts)
        for length, n in configuration:
            planned_counts[length] += n * n_sequences
    assert planned_counts == [0, *counts]


def test_knapsack_matches_brute_force():
    values = np.array([0, 0, 0.15, 0.31, 0, 0.48, 0, 0, 0, 0, 0, 0])
    configurations = [
        (2 * a + 3 * b + 5 * c, a, b, c) for a, b, c in product(range(6), repeat=3)
    ]
    best_values = [
        max(
            np.dot(counts, values[[2, 3, 5]])
            for size, *counts in configurations
            if size <= capacity
        )
        for capacity in range(len(values))
    ]
    assert solve_knapsack(values)[0] == pytest.approx(best_values)


def test_plan_is_near_lower_bound_where_best_fit_is_suboptimal():
    demand = np.zeros(257, np.int64)
    demand[60:113] = 100_000
    lower_bound = demand @ np.arange(257) / 256
    assert (
        plan_sequences(demand).total()
        < 1.01 * lower_bound
        < 1.09 * lower_bound
        < best_fit_decreasing(demand).total()
    )


def test_edge_case_rows_round_trip_through_chunking_and_packing(spark):
    chunks_df = tokenize_into_chunks(
        make_edge_case_docs(spark),
        tokenizer_path(WORD_TOKENIZER),
        end_id=0,
        capacity=100,
    )
    packed_df = pack(chunks_df, capacity=100)
    assert row_multiset(packed_df.select(*chunks_df.columns)) == Counter(
        expected_chunks(EDGE_CASE_DOCS, 100)
    )
    assert_contiguous(packed_df, 100)
    sequences = dict(rows(assemble_sequences(packed_df).select("sequence_id", "ids")))
    for sequence_id, offset, token_bytes in rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_bytes)
    assert row_multiset(
        unpack_sequences(assemble_sequences(packed_df)).select(*packed_df.columns)
    ) == row_multiset(packed_df)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    lengths_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 7, 1 + id % 64) AS length"
    )
    chunks_df = lengths_df.selectExpr(
        "*", "1 AS number", "2 AS run", "3 AS offset", "4 AS `a.b`"
    )
    packed_df = pack(chunks_df, capacity=64)
    assert_contiguous(packed_df, 64)
    assert row_multiset(packed_df) == row_multiset(
        pack(chunks_df.repartition(5), capacity=64)
    )
    assert row_multiset(packed_df.select("number", "run")) == {(1, 2): 30_000}


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(
        tokenize_into_chunks(
            make_df(spark, [], DOCS_SCHEMA), tokenizer_path(WORD_TOKENIZER), 0
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack(make_df(spark, [(9,), (None,), (8,)], "length long"), capacity=8)


def test_query_splits_only_docs_exceeding_sequence_length(spark, tmp_path):
    docs = [(1, "a " * 2_047), (2, "a " * 2_048), (3, None), (4, generate_prose(4))]
    packed_df = packed_sequences(
        spark, corpus.write_rows(tmp_path, "documents", docs, DOCS_SCHEMA)
    )
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_chunks(docs, 2_048)
    ]
    assert sorted(rows(packed_df.drop("sequence_id", "offset"))) == expected
    assert packed_df.select("sequence_id").distinct().count() == 3


def brute_force_min_sequences(lengths, capacity):
    """Return the minimum sequence count by trying each chunk in every existing or new sequence."""
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
            for loads in packings
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


@pytest.mark.parametrize("seed", [1, 2])
def test_query_sequence_count_matches_brute_force_optimum(spark, tmp_path, seed):
    rng = random.Random(seed)
    lengths = [rng.randint(400, 1_300) for _ in range(11)]
    docs = [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    packed_df = packed_sequences(
        spark, corpus.write_rows(tmp_path, "documents", docs, DOCS_SCHEMA)
    )
    assert packed_df.select(
        "sequence_id"
    ).distinct().count() == brute_force_min_sequences(lengths, 2_048)
