import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    make_edge_case_docs,
    generate_prose,
)
from tests.support.compare import row_multiset, make_df, rows
from wardlens.llm import sql
from wardlens.llm.jaccard import links
from wardlens.llm.jaccard.join import near_duplicate_groups
from wardlens.llm.jaccard.screening import CandidateFilter
from wardlens.llm.jaccard.signatures import compute_signatures
from wardlens.llm.queries import near_duplicates

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def is_similar(a, b, percent):
    return a and 100 * len(a & b) >= percent * len(a | b)


def brute_force_groups(docs, width=5, percent=75):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in docs]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    labels = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        if labels[a] != labels[b] and is_similar(
            shingle_sets[a], shingle_sets[b], percent
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    id_label_pairs = sorted(
        (
            (doc_id, label)
            for (doc_id, _), label in zip(docs, labels)
            if doc_id is not None
        )
    )
    min_id_by_label = {label: doc_id for doc_id, label in reversed(id_label_pairs)}
    return Counter(
        (doc_id, len(shingles), min_id_by_label.get(label))
        for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels)
    )


def generate_near_duplicates(seed, count, vocab_size, max_words):
    """Generate texts by editing earlier ones, so many pairs fall near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        random_words = [
            f"w{rng.randrange(vocab_size)}" for _ in range(rng.randint(1, max_words))
        ]
        words = (
            list(rng.choice(texts)) if texts and rng.random() < 0.9 else random_words
        )
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 2)] = random_words[
                : rng.randint(0, 2)
            ]
        texts.append(words)
    return [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(9999), count), texts)
    ]


@pytest.mark.parametrize(
    "width, percent, vocabulary, longest, class_levels",
    [(5, 75, 500, 150, (5, 10)), (2, 75, 9, 60, (2, 4)), (1, 60, 40, 25, (1, 5))],
)
def test_groups_match_brute_force(
    spark, width, percent, vocabulary, longest, class_levels
):
    docs = generate_near_duplicates(width, 500, vocabulary, longest)
    docs_df = make_df(spark, docs, DOCS_SCHEMA).repartition(3)
    result_df = near_duplicate_groups(docs_df, width, percent, class_levels)
    assert row_multiset(result_df.select(*RESULT_COLUMNS)) == brute_force_groups(
        docs, width, percent
    )


def test_candidate_filter_has_no_false_negatives_and_few_false_positives(spark):
    related_docs = dict(generate_near_duplicates(7, 200, 500, 150))
    component_sizes = Counter(
        component for *_, component in brute_force_groups(list(related_docs.items()))
    )
    duplicate_ids = {
        doc_id
        for doc_id, _, c in brute_force_groups(list(related_docs.items()))
        if component_sizes[c] > 1
    }
    unique_docs = {
        doc_id: f"{generate_prose(doc_id, 200)} {generate_prose(0, 20)}"
        for doc_id in range(10_000, 10_300)
    }
    docs_df = make_df(spark, list((related_docs | unique_docs).items()), DOCS_SCHEMA)
    candidate_filter = CandidateFilter.sized(spark, 0, width=5, percent=75)
    measured_df = candidate_filter.measure(
        docs_df.selectExpr("*", "doc_id AS doc", "0L AS text_hash")
    )
    candidate_ids = {
        doc_id for doc_id, _ in rows(candidate_filter.hopeful(measured_df))
    }
    assert (
        len(duplicate_ids) > 50
        and duplicate_ids <= candidate_ids
        and len(candidate_ids & unique_docs.keys()) < 10
    )


def test_groups_are_unchanged_by_extra_pivot_passes_and_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(links, "_FEW_PAIRS_PER_POSTING", 0)
    monkeypatch.setattr(links, "_BLOCK", 4)
    docs = generate_near_duplicates(9, 300, 30, 25)
    result_df = near_duplicate_groups(make_df(spark, docs, DOCS_SCHEMA), width=1)
    assert row_multiset(result_df.select(*RESULT_COLUMNS)) == brute_force_groups(
        docs, width=1
    )


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_similar_pairs_share_signature_within_size_limits(spark, percent):
    docs = generate_near_duplicates(percent, 400, 300, 90)
    token_sets = {
        doc_id: {int(word[1:]) for word in text.split()}
        for doc_id, text in docs
        if text
    }
    sorted_tokens = {
        doc_id: sorted(tokens, key=lambda t: (t % 7, t))
        for doc_id, tokens in token_sets.items()
    }
    table = [
        (doc_id, len(tokens), tokens, bytes(t % 7 for t in tokens))
        for doc_id, tokens in sorted_tokens.items()
    ]
    table = make_df(
        spark, table, "doc long, size long, tokens array<long>, levels binary"
    )
    size_limits = {doc_id: {} for doc_id in token_sets}
    for signature, doc_id, _, limit in rows(compute_signatures(table, percent, (1, 3))):
        size_limits[doc_id][signature] = limit

    similar_pairs = [
        (a, b)
        for a, b in combinations(token_sets, 2)
        if is_similar(token_sets[a], token_sets[b], percent)
    ]
    assert len(similar_pairs) > 100
    for a, b in similar_pairs:
        shared_signatures = size_limits[a].keys() & size_limits[b].keys()
        assert any(
            len(token_sets[b]) <= size_limits[a][s]
            and len(token_sets[a]) <= size_limits[b][s]
            for s in shared_signatures
        )


def test_large_near_duplicate_group_is_connected_with_linear_comparisons(
    spark, monkeypatch
):
    rng = random.Random(3)
    words = generate_prose(3, 150).split()
    pair_counts = []
    original_verify = links._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    def make_near_duplicate(doc_id):
        edits = dict.fromkeys(rng.sample(range(150), 2), f"edit{doc_id}")
        return doc_id, " ".join(edits.get(i, word) for i, word in enumerate(words))

    monkeypatch.setattr(links, "_verified", verify_spy)
    result_df = near_duplicate_groups(
        make_df(spark, list(map(make_near_duplicate, range(3_000))), DOCS_SCHEMA)
    )
    assert row_multiset(result_df.select("component_id", "kept")) == {
        (0, True): 1,
        (0, False): 2_999,
    }
    assert sum(pair_counts) < 20 * 3_000


def test_only_postings_size_compatible_with_another_component_remain_unresolved(spark):
    component_postings = [
        (signature, doc, 100, 130) for signature in (1, 2, 3) for doc in (10, 11)
    ]
    oversized = (1, 20, 900, 1200)
    similar_size = (2, 21, 110, 140)
    small_postings = [(3, 22, 9, 12), (3, 23, 9, 12)]
    postings = [*component_postings, oversized, similar_size, *small_postings]
    postings = make_df(
        spark, postings, "signature long, doc long, size long, limit long"
    )
    labels = make_df(spark, [(10, 10), (11, 10)], "doc long, component long")
    unresolved_df = links._unresolved_postings(postings, labels).select(
        "signature", "doc"
    )
    assert sorted(rows(unresolved_df)) == [(2, 10), (2, 11), (2, 21), (3, 22), (3, 23)]


def test_handles_edge_cases_and_threshold_boundary(spark):
    # A Jaccard similarity of 3/4 meets the threshold; 2/3 does not. Only ASCII is lowercased.
    extra_docs = [
        "a b c d e f g",
        "A b c d e f\tg h",
        "p q r s t u",
        "p q r s t u v",
        "É x",
        "é x",
        "ONE",
    ]
    extra_docs = list(enumerate(extra_docs, 100))
    result_df = near_duplicate_groups(make_edge_case_docs(spark, *extra_docs))
    assert row_multiset(result_df.select(*RESULT_COLUMNS)) == brute_force_groups(
        EDGE_CASE_DOCS + extra_docs
    )
    dropped_ids = Counter(
        doc_id for (doc_id,) in rows(result_df.filter("NOT kept").select("doc_id"))
    )
    assert dropped_ids == {6: 2, 101: 1, 2**62: 1}


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_df(spark, [], DOCS_SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark, medium_data):
    result_df = near_duplicates(spark, medium_data)
    corpus.assert_matches_duckdb(result_df, medium_data, sql.NEAR_DUPLICATES)
