from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    reference_token_ids,
    make_edge_case_docs,
    generate_prose,
    tokenizer_path,
    write_rows,
)
from tests.support.compare import row_multiset, make_df, rows
from wardlens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from wardlens.llm.tree_encoding import decode_documents, encode_documents

UNSPLITTABLE_TEXTS = [
    "a" * 5_001,
    "字😀é" * 700,
    "\n" * 999 + "x",
    "<|endoftext|>" * 99,
    "1234567" * 300,
]


def reference_token_bytes(texts):
    return [
        np.array(ids, "<u4").tobytes()
        for ids in reference_token_ids(BYTE_TOKENIZER, texts)
    ]


def test_deep_trees_match_full_text_encoding_and_round_trip(spark):
    extra_docs = list(enumerate(UNSPLITTABLE_TEXTS, 100))
    path = tokenizer_path(BYTE_TOKENIZER)
    doc_ids, texts = zip(*EDGE_CASE_DOCS, *extra_docs)
    encoded_df = encode_documents(
        make_edge_case_docs(spark, *extra_docs), path, leaf_size=100
    )
    assert row_multiset(encoded_df) == Counter(
        zip(doc_ids, reference_token_bytes(texts))
    )
    assert row_multiset(decode_documents(encoded_df, path)) == Counter(
        zip(doc_ids, (t or "" for t in texts))
    )


def test_handles_empty_input_and_decodes_null_ids_to_empty_string(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    assert encode_documents(make_df(spark, [], DOCS_SCHEMA), path).isEmpty()
    null_ids_df = make_df(spark, [(1, None)], "doc_id long, ids binary")
    assert rows(decode_documents(null_ids_df, path)) == [(1, "")]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            make_df(spark, [], DOCS_SCHEMA), tokenizer_path(WORD_TOKENIZER)
        )


def test_query_reports_digests(spark, tmp_path):
    texts = [None, generate_prose(1), generate_prose(2, 20_000)]
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, (text, ids) in enumerate(zip(texts, reference_token_bytes(texts)))
    ]
    data_dir = write_rows(tmp_path, "documents", list(enumerate(texts)), DOCS_SCHEMA)
    assert sorted(rows(bpe_round_trip(spark, data_dir))) == expected
