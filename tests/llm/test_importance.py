import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import array, avg, col, lit

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_junk_text,
    make_edge_case_docs,
    generate_prose,
    write_rows,
)
from tests.support.compare import row_multiset, make_df, rows
from wardlens.llm.arrays import splitmix64
from wardlens.llm.importance import fit_log_ratios, gumbel_top_k, select_by_quality
from wardlens.llm.queries import importance_sample

LABELS_SCHEMA = "doc_id long, quality int"
IS_JUNK = {doc_id: doc_id % 5 == 0 for doc_id in range(100, 500)}
CORPUS = [
    (doc_id, (generate_junk_text if is_junk else generate_prose)(doc_id, 60 + doc_id))
    for doc_id, is_junk in IS_JUNK.items()
]
LABEL_ROWS = [
    (doc_id, int(not is_junk)) for doc_id, is_junk in IS_JUNK.items() if doc_id < 260
]


def reference_ngram_buckets(text):
    """Return the (unigram, bigram) hash buckets for each token."""
    word_chars = rb"a-zA-Z0-9\x80-\xff"
    tokens = re.findall(
        rb"[%b]+|[^\x00- %b]+" % (word_chars, word_chars), (text or "").encode()
    )
    unigrams = [
        1 if i >= 2 and token == tokens[i - 2] else xxhash.xxh3_64_intdigest(token)
        for i, token in enumerate(tokens)
    ]
    bigrams = [
        (3 * previous + current) % 2**64
        for previous, current in zip([0, *unigrams], unigrams)
    ]
    return [
        (a % 10_000, b % 10_000)
        for a, b in zip(unigrams, splitmix64(np.array(bigrams, "u8")).tolist())
    ]


def test_query_matches_reference_models_weights_and_sample(spark, tmp_path):
    docs = [*CORPUS[:200], *EDGE_CASE_DOCS[:5]]
    target_ids = {doc_id for doc_id, quality in LABEL_ROWS if quality}
    ngrams = {doc_id: reference_ngram_buckets(text) for doc_id, text in docs}
    raw_counts = Counter(range(10_000)) + Counter(
        b for doc_ngrams in ngrams.values() for pair in doc_ngrams for b in pair
    )
    target_counts = Counter(
        bucket for doc_id in target_ids for pair in ngrams[doc_id] for bucket in pair
    )
    n_raw = raw_counts.total()
    n_target = target_counts.total()
    smoothed_counts = {
        b: n * (target_counts[b] + 5) / (n_target * n / n_raw + 5)
        for b, n in raw_counts.items()
    }
    n_smoothed = sum(smoothed_counts.values())
    log_ratio = {
        b: math.log(smoothed_counts[b] / n_smoothed) - math.log(n / n_raw)
        for b, n in raw_counts.items()
    }

    noise_hashes_expr = "transform(sequence(0, 300), n -> xxhash64(0, doc_id, xxhash64(coalesce(text, '')), n))"
    expected = []
    for doc_id, noise_hashes in rows(
        make_df(spark, docs, DOCS_SCHEMA).selectExpr("doc_id", noise_hashes_expr)
    ):
        ratios = [log_ratio[a] + log_ratio[b] for a, b in ngrams[doc_id]]
        passages = [
            ratios[:end][-128:] for end in range(128, len(ratios) + 128, 128)
        ] or [[]]
        noise = (
            -math.log(-math.log(((h % 2**64 >> 12) + 0.5) / 2**52))
            for h in noise_hashes
        )
        gumbel_keys = sorted(
            sum(passage) + gumbel for passage, gumbel in zip(passages, noise)
        )
        expected.append((gumbel_keys[len(gumbel_keys) // 2], doc_id, sum(ratios)))

    write_rows(tmp_path, "labels", LABEL_ROWS, LABELS_SCHEMA)
    result_df = importance_sample(
        spark, write_rows(tmp_path, "documents", docs, DOCS_SCHEMA)
    ).orderBy("rank")
    actual = rows(result_df.select("gumbel_key", "doc_id", "log_weight"))
    assert np.allclose(actual, sorted(expected, reverse=True), rtol=1e-9, atol=1e-9)
    assert rows(result_df.select("kept")) == [(True,)] * 164 + [(False,)] * 41


def test_sample_varies_by_seed_and_does_not_favor_short_texts(spark, medium_data):
    tables = [
        spark.read.parquet(f"{medium_data}/{t}.parquet")
        for t in ("documents", "labels")
    ]
    first_sample, second_sample = (
        select_by_quality(*tables, k=100, seed=seed).filter("kept") for seed in (1, 2)
    )
    assert 10 < first_sample.join(second_sample, "doc_id").count() < 90
    assert first_sample.filter("n_ngrams < 128").isEmpty()


def test_drops_unlabeled_junk_and_keeps_unlabeled_prose(spark):
    docs = make_df(spark, CORPUS, DOCS_SCHEMA)
    labels = make_df(spark, LABEL_ROWS, LABELS_SCHEMA)
    result_df = select_by_quality(docs, labels, max_target_docs=100)
    assert {
        doc_id: not kept for doc_id, kept in rows(result_df.select("doc_id", "kept"))
    } == IS_JUNK
    repartitioned_result_df = select_by_quality(
        docs.repartition(5), labels, max_target_docs=100
    )
    assert row_multiset(repartitioned_result_df) == row_multiset(result_df)


def test_log_ratios_are_near_zero_when_target_equals_raw_corpus(spark):
    docs = make_df(spark, CORPUS, DOCS_SCHEMA)
    assert np.abs(fit_log_ratios(docs, docs, buckets=64)).max() < 1e-3


def test_gumbel_top_k_samples_proportionally_to_weights(spark):
    weights_df = spark.range(60_000).select(
        col("id").alias("doc_id"),
        lit(0).alias("text_hash"),
        array(col("id") % 2 * math.log(3)).alias("passages"),
    )
    counts_df = (
        gumbel_top_k(weights_df, 2_000)
        .filter("kept")
        .groupBy(col("doc_id") % 2)
        .count()
    )
    counts = dict(rows(counts_df))
    assert sum(counts.values()) == 2_000 and counts[1] == pytest.approx(1_500, abs=70)


def test_ranks_all_edge_case_rows_and_gives_blank_texts_neutral_weight(spark):
    labels = make_df(
        spark, [(6, 1), (6, 1), (None, 1), (4, None), (99, 0)], LABELS_SCHEMA
    )
    ranked_rows = select_by_quality(make_edge_case_docs(spark), labels, k=5).collect()
    assert sorted(row.rank for row in ranked_rows) == list(range(len(EDGE_CASE_DOCS)))
    assert sum(row.kept for row in ranked_rows) == 5
    assert {row.log_weight for row in ranked_rows if row.doc_id in (1, 2, 3)} == {0.0}


def test_keeps_all_docs_without_labels_and_handles_empty_input(spark):
    empty_labels = make_df(spark, [], LABELS_SCHEMA)
    assert select_by_quality(make_edge_case_docs(spark), empty_labels).filter(
        "kept"
    ).count() == len(EDGE_CASE_DOCS)
    assert select_by_quality(make_df(spark, [], DOCS_SCHEMA), empty_labels).isEmpty()


def test_selection_agrees_with_labels_on_sample_data(spark, medium_data):
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    labeled_df = importance_sample(spark, medium_data).join(labels, "doc_id")
    keep_rate = dict(
        rows(labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.1
