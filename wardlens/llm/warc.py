"""Write WARC archives, make whole-file gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream can only be read sequentially. Normalisation
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of
offsets. Any number of tasks can then read its records by random access.

Each task attempt writes to unique file names, and a folder's ``manifest.parquet`` lists only the
files from attempts that Spark committed, so output from failed attempts is never read. Tasks access
files through ``pyarrow.fs``, so a folder may be on shared storage, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import io
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, equal_null, lit, sha1, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.documents import coalesce_empty
from wardlens.llm.tasks import (
    TEXT_BYTES_PER_BATCH,
    Batches,
    map_batches,
    rebatch_by_size,
)
from wardlens.llm.warc_records import (
    build_page_record,
    read_header,
    read_payload,
    read_record_body,
)
from wardlens.operators.joins import broadcast_if_small, join_on
from wardlens.sources.folders import Folder, materialize

_MANIFEST = "manifest.parquet"
_SIDECAR_SUFFIX = ".index.jsonl"
_SIDECAR = "name string, offset long, length long, record_id string, record_type string, url string"
_RECORDS = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_GZIP_WINDOW = 31
_HEADER_BYTES = 500
_BUFFER_BYTES = 2**20
_ARCHIVE_BYTES_PER_TASK = 32 * 2**20
_ENTRIES_PER_TASK = 200_000


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row as whole-file gzip to a new ``folder`` and return the ``archive`` paths.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` becomes the response record and the rest become revisit records. ``date`` is the
    capture time and defaults to now.

    Null html becomes an empty payload, and payloads are never truncated. A null url becomes
    ``about:blank``, and a null id sorts lowest. Rows with the same id and payload each get a record,
    with the same type and record id. Other columns are ignored. Empty input writes no archives.
    """
    payload = coalesce_empty("html").cast("binary")
    digest = sha2(payload, 256).alias("digest")
    rows = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload"), digest
    )
    originals = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    rows = join_on(rows, broadcast_if_small(materialize(originals)), ["digest"], "left")
    revisits = when(~equal_null("page_id", "original"), col("original")).alias(
        "revisits"
    )

    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, Folder(pages.sparkSession, folder).uri(), timestamp
    )
    names = map_batches(
        rows.select("page_id", "url", "payload", revisits),
        write_partition,
        "name string",
    )
    return _commit_manifest(names, folder)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` to a new ``folder`` with one gzip member per record and a sidecar index.

    Record bytes and order are preserved regardless of the input's member boundaries. A gzip stream
    is not splittable, so each archive is processed by one task, a megabyte at a time. Null and
    duplicate paths are skipped, and a corrupt archive fails the job. Returns the new ``archive`` paths.
    """
    sources = archives.select("archive").dropna().distinct()
    partitioned_sources = sources.repartitionByRange(max(1, sources.count()), "archive")
    normalise_partition = partial(
        _normalise_batches, Folder(archives.sparkSession, folder).uri()
    )
    manifest = map_batches(
        partitioned_sources,
        normalise_partition,
        "name string, source string, records long",
    )
    return _commit_manifest(manifest, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``archive``, ``offset`` and ``length`` from a normalised ``folder``'s sidecars.

    Filter the result on ``url``, ``record_id`` or ``record_type`` to read a subset of records. Tasks
    get the sidecar names from the manifest, so the driver never lists or collects them.
    """
    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}")
    (num_records,) = manifest.agg(F.sum("records")).first()
    num_partitions = math.ceil((num_records or 1) / _ENTRIES_PER_TASK)
    schema = to_arrow_schema(StructType.fromDDL(_SIDECAR))
    read_partition = partial(_read_sidecars, Folder(spark, folder).uri(), schema)
    names = manifest.select("name").repartition(num_partitions, "name")
    return _with_archive_path(map_batches(names, read_partition, _SIDECAR), folder)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records listed in ``index``. The ``payload`` is empty for revisit records."""
    (total_bytes,) = index.agg(F.sum("length")).first()
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil((total_bytes or 0) / _ARCHIVE_BYTES_PER_TASK)
    )
    members = index.select("archive", "offset", "length")
    return map_batches(
        members.repartitionByRange(
            num_partitions, "archive", "offset"
        ).sortWithinPartitions(*members),
        _read_members,
        "record_id string, record_type string, url string, page_id long, "
        "refers_to_record string, payload binary",
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return the full payload size, SHA-1 and referenced page for each response or revisit record.

    A revisit gets these values from its response; they are null if that is missing from ``records``.
    """
    is_revisit = col("record_type") == "revisit"
    captures = materialize(
        records.where(is_revisit | (col("record_type") == "response")).select(
            "page_id",
            "record_type",
            when(is_revisit, col("refers_to_record"))
            .otherwise(col("record_id"))
            .alias("id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    responses = captures.where(~is_revisit).drop("record_type").distinct()
    responses = responses.withColumnRenamed("page_id", "response_page")
    resolved = join_on(
        captures.select("page_id", "record_type", "id"), responses, ["id"], "left"
    )
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(is_revisit, col("response_page")).alias("refers_to"),
    )


def _commit_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    manifest.write.parquet(f"{folder}/{_MANIFEST}")
    return _with_archive_path(
        manifest.sparkSession.read.parquet(f"{folder}/{_MANIFEST}"), folder
    )


def _with_archive_path(rows: DataFrame, folder: str) -> DataFrame:
    prefix = lit(f"{Folder(rows.sparkSession, folder).uri()}/")
    return rows.withColumn("archive", concat(prefix, "name")).drop("name")


def _write_archive(folder: str, date: str, batches: Batches) -> Batches:
    pages = (
        page
        for batch in rebatch_by_size(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    name = _new_archive_name()
    with _open_output_stream(f"{folder}/{name}") as target:
        _write_member(
            target,
            (build_page_record(date=date, **p) for p in chain([first_page], pages)),
            level=1,
        )
    yield pa.record_batch({"name": [name]})


def _normalise_batches(folder: str, batches: Batches) -> Batches:
    for source in (path for batch in batches for path in batch["archive"].to_pylist()):
        name, num_records = _new_archive_name(), 0
        with (
            _open(source) as compressed,
            io.BufferedReader(
                gzip.GzipFile(fileobj=compressed), _BUFFER_BYTES
            ) as decompressed,
            _open_output_stream(f"{folder}/{name}") as target,
            _open_output_stream(f"{folder}/{name}{_SIDECAR_SUFFIX}") as sidecar,
        ):
            for entry in _copy_as_members(decompressed, target):
                sidecar.write(json.dumps({"name": name, **entry}).encode() + b"\n")
                num_records += 1
        yield pa.record_batch(
            {"name": [name], "source": [source], "records": [num_records]}
        )


def _copy_as_members(decompressed: BinaryIO, target: BinaryIO) -> Iterator[dict]:
    offset = 0
    while header := read_header(decompressed):
        length = _write_member(
            target, chain([header.raw], read_record_body(decompressed, header)), level=4
        )
        yield {
            "offset": offset,
            "length": length,
            **_extract_record_identifiers(header.fields),
        }
        offset += length


def _write_member(target: BinaryIO, parts: Iterator[bytes], level: int) -> int:
    """Write ``parts`` as one gzip member and return its compressed size in bytes."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    length = sum(target.write(compressor.compress(part)) for part in parts)
    return length + target.write(compressor.flush())


def _read_sidecars(folder: str, schema: pa.Schema, batches: Batches) -> Batches:
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        with _open(f"{folder}/{name}{_SIDECAR_SUFFIX}") as sidecar:
            while lines := sidecar.readlines(_BUFFER_BYTES):
                yield pa.RecordBatch.from_pylist(list(map(json.loads, lines)), schema)


def _read_members(batches: Batches) -> Batches:
    records, buffered_bytes = [], 0
    for record in _fetch_records(
        entry for batch in batches for entry in batch.to_pylist()
    ):
        records.append(record)
        buffered_bytes += len(record["payload"]) + _HEADER_BYTES
        if buffered_bytes >= TEXT_BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records, _RECORDS)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORDS)


def _fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        with _open(archive) as source:
            for entry in archive_entries:
                source.seek(entry["offset"])
                record = io.BytesIO(
                    zlib.decompress(source.read(entry["length"]), _GZIP_WINDOW)
                )
                header = read_header(record)
                page_id = header.fields.get("warc-page-id")
                yield _extract_record_identifiers(header.fields) | {
                    "page_id": int(page_id) if page_id else None,
                    "refers_to_record": header.fields.get("warc-refers-to"),
                    "payload": read_payload(record, header),
                }


def _extract_record_identifiers(fields: dict[str, str]) -> dict[str, str | None]:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
    }


def _new_archive_name() -> str:
    return f"{uuid.uuid4().hex}.warc.gz"


def _open(uri: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(uri)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def _open_output_stream(uri: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=_BUFFER_BYTES)
