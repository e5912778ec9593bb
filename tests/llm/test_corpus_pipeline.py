import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, decoders

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_junk_text,
    make_edge_case_docs,
    generate_prose,
    tokenizer_path,
    write_rows,
)
from tests.support.compare import rows
from wardlens.llm.queries import WORD_TOKENIZER
from wardlens.sources import folders
from wardlens.sources.folders import materialize

LABELS_SCHEMA = "doc_id long, quality int"


def ids(docs):
    return Counter(doc_id for (doc_id,) in rows(docs.select("doc_id")))


CLEAN_TEXTS = {
    doc_id: generate_prose(doc_id, 2_000 if doc_id == 4 else 200)
    for doc_id in range(60)
}


@pytest.fixture
def folder(tmp_path):
    good_docs = list((CLEAN_TEXTS | {3: f"Sign in\n{CLEAN_TEXTS[3]}"}).items())
    injected_docs = [(doc_id, generate_junk_text(doc_id)) for doc_id in range(100, 112)]
    injected_docs += [
        (200, generate_prose(200, 40)),
        (201, f"{generate_prose(1, 200)}\nAll rights reserved."),
    ]
    injected_docs += [(202, f"Indeed {generate_prose(2, 200)}")]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in [*range(42), *range(100, 108)]]
    write_rows(tmp_path, "labels", labels, LABELS_SCHEMA)
    return write_rows(tmp_path, "documents", good_docs + injected_docs, DOCS_SCHEMA)


def test_written_sequences_decode_to_cleaned_texts(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "shared_folder", lambda _: str(tmp_path / "shared"))
    layout = sorted(rows(run(spark, folder, output=tmp_path / "out")))
    assert not list(tmp_path.glob("shared/wardlens/scratch-*"))

    sequences_df = spark.read.parquet(str(tmp_path / "out" / "sequences"))
    sequences = dict(rows(sequences_df.select("sequence_id", "ids")))
    tokens_by_doc = defaultdict(list)
    for doc_id, _, start, length, checksum, sequence_id, offset in layout:
        chunk = np.frombuffer(sequences[sequence_id], "<u4")[offset : offset + length]
        assert (start, checksum) == (len(tokens_by_doc[doc_id]), zlib.crc32(chunk))
        tokens_by_doc[doc_id] += chunk.tolist()
    assert sum(map(len, sequences.values())) == 4 * sum(
        map(len, tokens_by_doc.values())
    )
    assert max(map(len, sequences.values())) == 4 * 2_048

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    tokenizer.decoder = decoders.ByteLevel()
    expected_texts = {
        201 if doc_id == 1 else doc_id: text for doc_id, text in CLEAN_TEXTS.items()
    }
    assert tokens_by_doc.keys() == expected_texts.keys()
    for doc_id, text in expected_texts.items():
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]
        decoded = tokenizer.decode(tokens_by_doc[doc_id][:-1]).replace("</w>", "")
        assert "".join(decoded.split()) == "".join(text.split())


def test_each_stage_removes_only_expected_docs(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed_by_stage = []
    for _, stage in STAGES:
        input_ids = ids(docs)
        docs = materialize(stage(spark, docs, folder))
        removed_by_stage.append(sorted(input_ids - ids(docs)))
    assert removed_by_stage == [list(range(100, 112)), [200], [1], [202], []]


@pytest.mark.parametrize(
    "name, removed",
    [
        ("quality_classifier", []),
        ("quality_rules", [1, 2, 3, 5, None, 2**62]),
        ("exact_dedup", [1, 6, None, -(2**62)]),
        ("ngram_jaccard_join", [6, 6]),
    ],
)
def test_filter_stage_handles_edge_cases_and_preserves_schema(
    spark, tmp_path, name, removed
):
    docs = make_edge_case_docs(spark)
    filtered_df = dict(STAGES)[name](
        spark, docs, write_rows(tmp_path, "labels", [(6, 1)], LABELS_SCHEMA)
    )
    assert filtered_df.dtypes == docs.dtypes
    assert ids(filtered_df) == ids(docs) - Counter(removed)


def test_classifier_removes_junk_and_keeps_edge_case_rows(spark, folder):
    clean_rows = [(doc_id + 10, text) for doc_id, text in CLEAN_TEXTS.items()]
    docs = make_edge_case_docs(
        spark,
        *clean_rows,
        *((doc_id, generate_junk_text(doc_id)) for doc_id in range(100, 108)),
    )
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id in [*range(10, 46), *range(100, 104)]
    ]
    labels += [(None, 0), (4, None), (10, 1)]
    write_rows(folder, "labels", labels, LABELS_SCHEMA)
    filtered_df = dict(STAGES)["quality_classifier"](spark, docs, folder)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(ids(docs) - ids(filtered_df)) == list(range(100, 108))


def test_packing_handles_edge_cases(spark, tmp_path):
    layout_df = dict(STAGES)["best_fit_packing"](
        spark, make_edge_case_docs(spark), str(tmp_path)
    )
    assert ids(layout_df.filter("piece = 0")) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_rows(tmp_path, "labels", [], LABELS_SCHEMA)
    assert run(spark, write_rows(tmp_path, "documents", [], DOCS_SCHEMA)).isEmpty()
