import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
from pyarrow import orc

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    reference_token_ids,
    make_edge_case_docs,
    generate_prose,
    tokenizer_path,
    write_rows,
)
from tests.support.compare import make_df, physical_plan, rows
from wardlens.llm.queries import WORD_TOKENIZER, orc_token_files
from wardlens.llm.token_files import read_token_files, write_token_files


def round_trip(docs_df, path, **write_options):
    write_token_files(
        docs_df, str(path), tokenizer_path(WORD_TOKENIZER), end_id=1, **write_options
    )
    return read_token_files(docs_df.sparkSession, str(path))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    stored_rows = sorted(
        round_trip(make_edge_case_docs(spark), tmp_path / "ids").collect(),
        key=lambda r: r.start,
    )
    doc_ids, texts = zip(*EDGE_CASE_DOCS)
    expected = [
        (doc_id, (*ids, 1))
        for doc_id, ids in zip(doc_ids, reference_token_ids(WORD_TOKENIZER, texts))
    ]
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == Counter(
        expected
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]


def test_empty_input_round_trips(spark, tmp_path):
    assert round_trip(make_df(spark, [], DOCS_SCHEMA), tmp_path / "ids").isEmpty()


def test_point_lookup_scans_one_row_group_in_multi_stripe_files(spark, tmp_path):
    docs_df = make_df(
        spark, [(2 * i, generate_prose(i, 12)) for i in range(12_000)], DOCS_SCHEMA
    )
    stored_df = round_trip(docs_df, tmp_path / "ids", stripe_bytes=16_384)
    files = [orc.ORCFile(path) for path in tmp_path.glob("ids/*.orc")]
    assert sum(file.nstripes for file in files) > len(files)

    def measure_lookup(doc_id):
        lookup_df = stored_df.filter(f"doc_id = {doc_id}")
        num_matched = len(lookup_df.collect())
        assert f"EqualTo(doc_id,{doc_id})" in physical_plan(lookup_df)
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return num_matched, scan.metrics().apply("numOutputRows").value()

    num_matched, num_scanned = measure_lookup(5_000)
    assert num_matched == 1 and num_scanned <= 1_000
    # An odd-numbered ID is within a row group's min/max range, so only the Bloom filter can skip the group.
    assert measure_lookup(5_001) == (0, 0)


def test_query_reports_start_offsets_and_checksums(spark, tmp_path):
    texts = [generate_prose(1), None, generate_prose(2, 500)]
    data_dir = write_rows(
        tmp_path, "documents", list(enumerate(texts))[::-1], DOCS_SCHEMA
    )
    token_arrays = [
        np.array([*ids, 1], "<u4") for ids in reference_token_ids(WORD_TOKENIZER, texts)
    ]
    offsets = [0, *accumulate(map(len, token_arrays))]
    expected = [
        (doc_id, offsets[doc_id], len(ids), zlib.crc32(ids))
        for doc_id, ids in enumerate(token_arrays)
    ]
    assert sorted(rows(orc_token_files(spark, data_dir))) == expected
