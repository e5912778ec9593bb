import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark import TaskContext

from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    make_edge_case_docs,
    generate_prose,
    write_rows,
)
from tests.support.compare import row_multiset, make_df, physical_plan, rows
from wardlens.llm import sql
from wardlens.llm.blocks import BLOCK_KEYS_SETTING, DocumentBlocks
from wardlens.llm.queries import repeated_spans
from wardlens.llm.substrings import remove_repeated_spans
from wardlens.session import settings


def brute_force_duplicate_words(docs, width):
    """Yield each document's ID, its words, and a mask marking the words in repeated windows."""
    doc_words = [(text or "").encode().split() for _, text in docs]
    windows = [
        [tuple(w[start : start + width]) for start in range(len(w) - width + 1)]
        for w in doc_words
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(docs, doc_words, windows):
        covered = {
            start + offset
            for start, w in enumerate(doc_windows)
            if window_counts[w] > 1
            for offset in range(width)
        }
        yield doc_id, words, [i in covered for i in range(len(words))]


def kept(words, removed):
    return b" ".join(word for word, is_removed in zip(words, removed) if not is_removed)


def generate_overlapping_texts(seed, count, width):
    """Yield randomly spaced documents that copy spans of about ``width`` words from a shared source."""
    rng = random.Random(seed)
    source = generate_prose(seed, 40 * width).split()
    for doc_id in range(100, 100 + count):
        words = generate_prose(doc_id, rng.randint(0, 2 * width)).split()
        for _ in range(rng.randint(0, 2)):
            start = rng.randrange(len(source))
            insert_at = rng.randint(0, len(words))
            words[insert_at:insert_at] = source[
                start : start + width + rng.randint(-1, 4)
            ]
        yield doc_id, "".join(
            rng.choice([" ", " ", "\n", "\t \r"]) + word for word in words
        )


def test_query_matches_brute_force_on_edge_case_and_random_rows(spark, tmp_path):
    docs = [
        *EDGE_CASE_DOCS,
        *generate_overlapping_texts(1, 400, 35),
        (20, "echo " * 35),
        (21, "again " * 36),
    ]
    expected = Counter(
        (doc_id, len(words), sum(removed), sha256(kept(words, removed)).hexdigest())
        for doc_id, words, removed in brute_force_duplicate_words(docs, 35)
    )
    assert sum(0 < n_removed < n_words for _, n_words, n_removed, _ in expected) > 50
    assert (
        row_multiset(
            repeated_spans(spark, write_rows(tmp_path, "documents", docs, DOCS_SCHEMA))
        )
        == expected
    )


@pytest.mark.parametrize("width, depth, counters", [(1, 1, 16), (3, 3, 0.3), (6, 2, 0)])
def test_spans_are_exact_despite_sketch_overestimates(spark, width, depth, counters):
    docs = list(generate_overlapping_texts(width, 150, width))
    with settings(spark, {BLOCK_KEYS_SETTING: "150"}):
        result = remove_repeated_spans(
            make_df(spark, docs, DOCS_SCHEMA), width, depth, counters
        )
    result = {row.doc_id: row for row in result.collect()}
    for doc_id, words, removed in brute_force_duplicate_words(docs, width):
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        assert [tuple(span) for span in result[doc_id].spans] == [
            (r[0], r[-1] + 1) for r in runs
        ]
        assert b" ".join(result[doc_id].text.encode().split()) == kept(words, removed)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" One\ta b\nc two\n\nthree", "a  b c", "A b c\n", "ab c d", "a bc d"]
    docs = list(enumerate(texts, 1))
    result_df = remove_repeated_spans(make_df(spark, docs, DOCS_SCHEMA), width=3)
    assert sorted(rows(result_df.select("doc_id", "text"))) == [
        (1, " One\ttwo\n\nthree"),
        (2, ""),
        *docs[2:],
    ]


def test_groups_only_candidates_and_deduplicates_hot_keys_per_block(spark, monkeypatch):
    original_answer, calls = DocumentBlocks.answer, []

    def spy_answer(blocks, requests_df, *args):
        calls.append((blocks.count, requests_df))
        return original_answer(blocks, requests_df, *args)

    monkeypatch.setattr(DocumentBlocks, "answer", spy_answer)
    docs = [
        (doc_id, f"{generate_prose(doc_id, 100)} mark{doc_id} {generate_prose(-1, 44)}")
        for doc_id in range(2, 1_000)
    ]
    result_df = remove_repeated_spans(make_df(spark, docs, DOCS_SCHEMA))
    assert {row.n_removed for row in result_df.collect()} == {44}
    assert physical_plan(result_df).count("ReusedExchange") == 2

    num_blocks, candidates_df = calls[-1]
    num_digests = (
        sum(len(digests) for (digests,) in rows(candidates_df.select("digests"))) // 16
    )
    assert 10 <= num_digests <= 10 * num_blocks + 20


def test_ignores_conflicting_columns_and_handles_empty_input(spark):
    result_df = remove_repeated_spans(make_edge_case_docs(spark)).select(
        "doc_id", "n_removed"
    )
    assert row_multiset(result_df) == Counter(
        (doc_id, sum(removed))
        for doc_id, _, removed in brute_force_duplicate_words(EDGE_CASE_DOCS, 35)
    )
    assert remove_repeated_spans(make_df(spark, [], DOCS_SCHEMA)).isEmpty()


def test_task_retry_does_not_double_count_windows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    docs_df = make_df(
        spark, [(doc_id, generate_prose(doc_id)) for doc_id in range(50)], DOCS_SCHEMA
    ).coalesce(2)
    result_df = remove_repeated_spans(
        docs_df.mapInArrow(fail_first_attempt, DOCS_SCHEMA)
    )
    assert row_multiset(result_df.select("n_removed")) == {(0,): 50}


def test_query_matches_reference_sql(spark, small_data):
    result_df = repeated_spans(spark, small_data)
    corpus.assert_matches_duckdb(result_df, small_data, sql.REPEATED_SPANS)
