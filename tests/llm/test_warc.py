import gzip
import json
import random
from collections import Counter
from hashlib import sha1

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.llm.corpus import (
    PAGES_SCHEMA,
    generate_prose,
    with_conflicting_columns,
    write_rows,
)
from tests.support.compare import row_multiset, make_df, rows
from wardlens.llm import warc
from wardlens.llm.queries import warc_round_trip

LARGE, SMALL = "é" * 500, "x" * 999

# Synthetic records that mimic an archive written by a third-party tool.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://a.example/\r\n"
    b"content-length: 14\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n\r\n",
]


def read_archived_records(pages_df, base_dir):
    warc.normalise_archives(
        warc.write_archives(pages_df, f"{base_dir}/whole"), f"{base_dir}/seekable"
    )
    return warc.read_records(
        warc.read_index(pages_df.sparkSession, f"{base_dir}/seekable")
    )


def normalise_archive_bytes(spark, base_dir, content):
    (base_dir / "in.warc.gz").write_bytes(content)
    paths = [((base_dir / "in.warc.gz").as_uri(),)] * 2 + [(None,)]
    warc.normalise_archives(
        make_df(spark, paths, "archive string"), str(base_dir / "out")
    )


def test_deduplicates_large_payloads_keeping_highest_page_id_as_response(
    spark, tmp_path
):
    htmls = [LARGE, SMALL, LARGE, SMALL, None, LARGE]
    data_dir = write_rows(
        tmp_path,
        "pages",
        [(k, "http://a/", h) for k, h in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    payloads = [(html or "").encode() for html in htmls]
    dedup_fields = [
        ("revisit", 5) if page_id in (0, 2) else ("response", None)
        for page_id in range(6)
    ]
    assert sorted(rows(warc_round_trip(spark, data_dir))) == [
        (page_id, len(payload), sha1(payload).hexdigest(), *dedup_fields[page_id])
        for page_id, payload in enumerate(payloads)
    ]


def test_query_matches_reference_deduplication_on_random_pages(spark, tmp_path):
    rng = random.Random(9)
    htmls = [
        None,
        "",
        *(rng.choice("xé\n") * rng.randint(480, 1_020) for _ in range(60)),
    ]
    pages = {
        page_id: rng.choice(htmls) for page_id in rng.sample(range(-500, 500), 300)
    }
    expected = []
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        canonical_id = max(k for k, other in pages.items() if other == html)
        dedup_fields = (
            ("revisit", canonical_id)
            if len(payload) >= 1_000 and page_id < canonical_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *dedup_fields)
        )
    table = [
        (page_id, rng.choice([None, "http://a/"]), html)
        for page_id, html in pages.items()
    ]
    data_dir = write_rows(tmp_path, "pages", table, PAGES_SCHEMA)
    assert sorted(rows(warc_round_trip(spark, data_dir))) == expected


def test_edge_case_rows_round_trip_byte_for_byte(spark, tmp_path):
    long_text = generate_prose(1, 400_000)
    header_like_text = "\r\n\r\nWARC/1.1\r\n\x00"
    pages = [
        (1, None, long_text),
        (2, "http://a/é b\r\nX: y", header_like_text),
        (None, "u", None),
    ]
    pages += [(3, "u", LARGE), (3, "u", LARGE), (None, "u", LARGE)]
    records_df = read_archived_records(
        with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA)),
        tmp_path / "a folder",
    )
    assert row_multiset(
        records_df.select("page_id", "url", "record_type", "payload")
    ) == {
        (1, "about:blank", "response", long_text.encode()): 1,
        (
            2,
            "http://a/%C3%A9%20b%0D%0AX:%20y",
            "response",
            header_like_text.encode(),
        ): 1,
        (None, "u", "response", b""): 1,
        (3, "u", "response", LARGE.encode()): 2,
        (None, "u", "revisit", b""): 1,
    }
    summary_df = warc.describe_pages(records_df).filter("payload_bytes = 1000")
    assert row_multiset(summary_df.select("page_id", "refers_to")) == {
        (3, None): 2,
        (None, 3): 1,
    }


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.describe_pages(
        read_archived_records(make_df(spark, [], PAGES_SCHEMA), tmp_path)
    ).isEmpty()


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    pages_df = make_df(
        spark,
        [(page_id, "u", f"page {page_id}") for page_id in range(25_000)],
        PAGES_SCHEMA,
    )
    records_df = read_archived_records(
        pages_df.coalesce(1).mapInArrow(fail_first_attempt, PAGES_SCHEMA), tmp_path
    )
    assert row_multiset(records_df.select("page_id")) == Counter(
        (page_id,) for page_id in range(25_000)
    )


def test_each_record_becomes_one_gzip_member_at_its_indexed_offset(spark, tmp_path):
    uncompressed = b"".join(THIRD_PARTY_RECORDS)
    normalise_archive_bytes(
        spark,
        tmp_path,
        gzip.compress(uncompressed[:70]) + gzip.compress(uncompressed[70:]),
    )
    (archive,), (sidecar,) = tmp_path.glob("out/*.warc.gz"), tmp_path.glob(
        "out/*.jsonl"
    )
    entries = map(json.loads, sidecar.read_text().splitlines())
    content = archive.read_bytes()
    assert [
        gzip.decompress(content[e["offset"] :][: e["length"]]) for e in entries
    ] == THIRD_PARTY_RECORDS
    assert gzip.decompress(content) == uncompressed

    filtered_index_df = warc.read_index(spark, str(tmp_path / "out")).filter(
        "url = 'http://a.example/'"
    )
    assert rows(warc.read_records(filtered_index_df).select("payload")) == [
        (b"\r\n\r\nWARC/1.0\r\n",)
    ]


def test_tasks_read_only_sidecars_listed_in_manifest(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_ENTRIES_PER_TASK", 10)
    urls = [f"http://a/{i}" for i in range(39)] + ["http://a/" + "x" * 3_000_000]
    read_archived_records(
        make_df(spark, [(1, url, "") for url in urls], PAGES_SCHEMA).repartition(8),
        tmp_path,
    )
    # Simulate a truncated sidecar left behind by a lost task.
    (tmp_path / "seekable" / "lost.warc.gz.index.jsonl").write_text('{"name": "lost.wa')

    index_df = warc.read_index(spark, str(tmp_path / "seekable"))
    assert row_multiset(index_df.select("url")) == Counter((url,) for url in urls)
    assert index_df.rdd.getNumPartitions() == 4
    assert {path.split("/")[-2] for path in index_df.inputFiles()} == {
        "manifest.parquet"
    }


def test_empty_archive_has_empty_index(spark, tmp_path):
    normalise_archive_bytes(spark, tmp_path, gzip.compress(b""))
    assert warc.read_records(warc.read_index(spark, str(tmp_path / "out"))).isEmpty()


def test_rejects_archive_with_truncated_record(spark, tmp_path):
    with pytest.raises(PythonException, match="cut short"):
        normalise_archive_bytes(
            spark, tmp_path, gzip.compress(THIRD_PARTY_RECORDS[1][:-10])
        )
