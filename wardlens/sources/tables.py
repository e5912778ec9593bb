"""Versioned output tables that are safe under reruns, interrupted writes and concurrent reads.

Spark's overwrite mode deletes files before writing new ones, cannot empty a partition, and cannot
read from the path it overwrites. Every write here therefore goes to a new folder and is committed
by a small version file, written last, that lists the folders of each partition::

    <table>/data/write=000000002-1f0c9a2e/group_date_key=20131120/part-*.parquet
    <table>/versions/000000002.json

A *run* is the lifetime of one process. It vacuums only the folders written by its own jobs.
Folders from earlier runs are never deleted; :meth:`StoredTable.list_unused` records them for the
storage administrator. Only one process may write to a table at a time.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from wardlens.operators.joins import join_on, split_by_bloom_filter, union_all
from wardlens.sources.folders import COMPRESSION, Folder, OwnedFolder, materialize
from wardlens.sources.schemas import DATE_KEY

DateKeys = Collection[int | None]
TableMetadata = dict[str, Any]

BY_DAY = (DATE_KEY,)

# A partition with more writes than this is compacted into one.
MAX_WRITES_PER_DAY = 32

# A long-running writer retains its superseded folders for this many versions, so readers can finish.
VERSIONS_KEPT = 64

# Writes up to this size are cheap to join and shuffle, so shuffle avoidance is skipped for them.
SMALL_WRITE_BYTES = 2**20

# Rows are not copied file by file once their folders average more files than this.
_MAX_FILES_PER_FOLDER = 4

_WRITE, _WITHDRAWN = "write", "withdrawn"
_WHOLE_TABLE = ""
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_WRITE_FOLDER = re.compile(rf"{_WRITE}=(\d{{9}})-[0-9a-f]{{16}}")

UNUSED_LIST = "unused_folders.txt"

# Per table, the partition folders written by this run and the last version that referenced each.
_written_in_this_run: dict[str, dict[tuple[OwnedFolder, str], int]] = {}


class RowCountError(ValueError):
    """A write did not produce the expected row count and was not committed."""


@dataclass
class _TableVersion:
    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    keys: Sequence[str] = ()
    divided_by: str = DATE_KEY
    writes: dict[str, list[str]] = field(default_factory=dict)
    notes: TableMetadata = field(default_factory=dict)


class StoredTable:
    """A versioned Parquet table stored in a folder. Readers need only its path.

    Args:
        partition_by: The partition columns, if any. The first is the unit of overwrite and
            compaction. The API calls its values days, but they may be any integers, e.g. buckets.
        keys: The columns that identify a group of rows for :meth:`revise`. They must include
            all of ``partition_by``.
        sort_by: The sort order within each file, which lets filters skip row groups.

    Every write accepts ``notes``, small metadata values such as a batch ID that are committed
    atomically with the rows. Entries set to ``None`` are removed. Pass ``placed=True`` for rows
    that are already clustered by partition, to write them without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark, self.path = spark, str(path)
        self.partition_by, self.keys, self.sort_by = map(
            tuple, (partition_by, keys, sort_by)
        )
        self._versions = Folder(spark, f"{self.path}/versions")
        self._last_seen = 0
        self._publishing = threading.Lock()
        self._own = _written_in_this_run.setdefault(self._versions.uri(), {})

    def exists(self) -> bool:
        return self._current().number > 0

    def notes(self) -> TableMetadata:
        return self._current().notes

    def days(self) -> list[int | None]:
        """Return the values of the first partition column that have stored data."""
        return [
            _parse_partition_value(partition)
            for partition in self._current().writes
            if partition != _WHOLE_TABLE
        ]

    def folders(self, days: DateKeys | None = None) -> list[str]:
        """Return the data folders of the whole table or of the given partitions."""
        return self._folders(self._current(), days)

    def unused_folders(self) -> list[str]:
        """Return superseded and aborted write folders, excluding in-progress and unrelated ones."""
        version, candidates = self._current(), set()
        for write in Folder(self.spark, f"{self.path}/data").names():
            if (match := _WRITE_FOLDER.fullmatch(write)) and int(
                match[1]
            ) <= version.number:
                path = f"{self.path}/data/{write}"
                entries = Folder(self.spark, path).names()
                candidates |= {
                    f"{path}/{e}"
                    for e in entries
                    if e.startswith(f"{version.divided_by}=")
                }
                candidates |= {path for entry in entries if entry.startswith("part-")}
        return sorted(candidates - set(self._folders(version, None)))

    def list_unused(self) -> list[str]:
        """Write :meth:`unused_folders`, one per line, to the table's ``unused_folders.txt``.

        No later version can reference these folders, so they remain safe to delete.
        """
        unused = self.unused_folders()
        Folder(self.spark, self.path).update_text(
            UNUSED_LIST, "".join(f"{u}\n" for u in unused)
        )
        return unused

    def read(
        self, days: DateKeys | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not affect it.

        ``where`` must reference only ``keys``, because it also filters the tombstone scan.
        """
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        columns = StructType.fromJson(version.schema).names
        predicate = lit(True) if where is None else where
        rows = self._rows(version, self._folders(version, days)).filter(predicate)
        if version.keys and (delta_folders := self._folders(version, days, skip=1)):
            tombstones = self._withdrawals(version, delta_folders).filter(predicate)
            if self._are_small(delta_folders):
                is_superseded = col("_by") > col(_WRITE)
                rows = join_on(
                    rows, tombstones, version.keys, "left_anti", is_superseded
                )
            else:
                rows = union_all(_apply_tombstones(rows, tombstones, version.keys))
        return rows.select(*columns)

    def read_settled(self) -> DataFrame:
        """Like :meth:`read`, for a job that makes several passes over the whole table.

        Rows that may match a tombstone are joined up front, and the undeleted ones are
        materialized. Each pass then scans the table once instead of twice and needs no shuffle.
        """
        version = self._current()
        delta_folders = self._folders(version, None, skip=1)
        if not version.keys or self._are_small(delta_folders):
            return self.read()
        rows = self._rows(version, self._folders(version, None))
        tombstones = materialize(self._withdrawals(version, delta_folders))
        unaffected_df, merged_df = _apply_tombstones(rows, tombstones, version.keys)
        columns = StructType.fromJson(version.schema).names
        return union_all([unaffected_df, materialize(merged_df)]).select(*columns)

    def read_written(self, days: DateKeys | None, where: Column) -> DataFrame:
        """Like :meth:`read`, but include deleted rows that compaction has not yet removed."""
        version = self._current()
        rows = self._rows(version, self._folders(version, days)).filter(where)
        return rows.select(*StructType.fromJson(version.schema).names)

    def read_placed(self, days: DateKeys | None = None) -> DataFrame:
        """Like :meth:`read`, but clustered for a ``placed`` write with the same partition columns.

        Unaffected rows from each partition's base (first) write are not shuffled.
        """
        version = self._current()
        delta_folders = self._folders(version, days, skip=1)
        base_folders = sorted(set(self._folders(version, days)) - set(delta_folders))
        base_df = self._rows(version, base_folders)
        delta_df = self._rows(version, delta_folders)
        files = base_df.inputFiles()
        folders = {file.rpartition("/")[0] for file in files}
        if self._are_small(base_folders) or len(files) > _MAX_FILES_PER_FOLDER * len(
            folders
        ):
            return self.place(self.read(days))
        if version.keys and delta_folders:
            tombstones = self._withdrawals(version, delta_folders)
            base_df, merged_df = _apply_tombstones(base_df, tombstones, version.keys)
            delta_df = union_all(
                [merged_df, *_apply_tombstones(delta_df, tombstones, version.keys)]
            )
        columns = StructType.fromJson(version.schema).names
        return base_df.unionByName(self.place(delta_df)).select(*columns)

    def place(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` into few files per partition. Skewed partitions are still split."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def replace(
        self,
        rows: DataFrame,
        days: DateKeys | None = None,
        notes: TableMetadata | None = None,
        expected_rows: int | None = None,
        rows_per_file: int | None = None,
        placed: bool = False,
    ) -> StoredTable:
        """Overwrite the whole table, or only ``days``. A listed partition without rows is emptied.

        Multiple threads may overwrite different partitions concurrently.
        """
        return self.stage(rows, days, notes, expected_rows, rows_per_file, placed)()

    def stage(
        self,
        rows: DataFrame,
        days: DateKeys | None = None,
        notes: TableMetadata | None = None,
        expected_rows: int | None = None,
        rows_per_file: int | None = None,
        placed: bool = False,
    ) -> Callable[[], StoredTable]:
        """Write and validate the data for a :meth:`replace`. Return a function that commits it."""
        new_writes = self._write(rows if placed else self.place(rows), rows_per_file)
        staged_version = self._next(rows.schema, None)
        staged_version.writes = new_writes
        if days is not None and (
            unexpected := new_writes.keys()
            - _get_partition_folders(staged_version, days)
        ):
            raise ValueError(
                f"rows outside the days to replace: {', '.join(sorted(unexpected))}"
            )
        if expected_rows is not None:
            actual_rows = self._load(
                staged_version, self._folders(staged_version, None)
            ).count()
            if actual_rows != expected_rows:
                raise RowCountError(
                    f"{self.path}: wrote {actual_rows} rows, not {expected_rows}"
                )

        def commit() -> StoredTable:
            with self._publishing:
                version = self._next(rows.schema, notes)
                replaced = (
                    set(version.writes)
                    if days is None
                    else _get_partition_folders(version, days)
                )
                retained_writes = {
                    partition: names
                    for partition, names in version.writes.items()
                    if partition not in replaced
                }
                version.writes = retained_writes | new_writes
                return self._publish(version)

        return commit

    def note(self, notes: TableMetadata) -> StoredTable:
        """Commit ``notes`` as a metadata-only update."""
        return self._publish(
            self._next(StructType.fromJson(self._current().schema), notes)
        )

    def append(
        self, rows: DataFrame, notes: TableMetadata | None = None, placed: bool = False
    ) -> StoredTable:
        """Append ``rows`` to the table."""
        return self._add(rows if placed else self.place(rows), rows.schema, notes)

    def revise(
        self,
        groups: DataFrame,
        rows: DataFrame,
        notes: TableMetadata | None = None,
        placed: bool = False,
    ) -> StoredTable:
        """Upsert by group: delete all stored rows with the keys in ``groups`` and insert ``rows``.

        Only tombstones and the new rows are written, so the cost scales with the size of the
        change rather than the size of the affected partitions.
        """
        tombstones = groups.select(*self.keys, lit(True).alias(_WITHDRAWN))
        if placed:
            return self._add(
                union_all([rows, self.place(tombstones)]), rows.schema, notes
            )
        return self._add(self.place(union_all([rows, tombstones])), rows.schema, notes)

    def compact(self, max_writes: int = 1, file_by_file: bool = False) -> StoredTable:
        """Compact each partition with more than ``max_writes`` writes into a single folder.

        Use ``file_by_file`` when the base write holds most of the rows: see :meth:`read_placed`.
        """
        fragmented = [
            partition
            for partition, names in self._current().writes.items()
            if len(names) > max_writes
        ]
        if not fragmented:
            return self
        days = (
            list(map(_parse_partition_value, fragmented)) if self.partition_by else None
        )
        if file_by_file:
            return self.replace(self.read_placed(days), days, placed=True)
        return self.replace(self.read(days), days)

    def free(self, versions_kept: int = 1) -> StoredTable:
        """Vacuum this run's folders that none of the last ``versions_kept`` versions reference.

        This invalidates DataFrames that were read from older versions.
        """
        current = self._current()
        self._mark_used(current)
        for (write_folder, partition), last_used in list(self._own.items()):
            if last_used <= current.number - versions_kept:
                write_folder.discard(partition)
                del self._own[write_folder, partition]
        return self

    def _current(self) -> _TableVersion:
        # A stream commits many versions, so the folder is listed only on the first call.
        number = self._last_seen or max(
            (int(name.removesuffix(".json")) for name in self._versions.names()),
            default=0,
        )
        while self._versions.exists(_version_filename(number + 1)):
            number += 1
        self._last_seen = number
        if not number:
            return _TableVersion()
        return _TableVersion(
            **json.loads(self._versions.read_text(_version_filename(number)))
        )

    def _next(self, schema: StructType, notes: TableMetadata | None) -> _TableVersion:
        current = self._current()
        return _TableVersion(
            number=current.number + 1,
            schema=schema.toNullable().jsonValue(),
            keys=self.keys,
            divided_by=(self.partition_by or BY_DAY)[0],
            writes=current.writes,
            notes={
                k: v
                for k, v in (current.notes | (notes or {})).items()
                if v is not None
            },
        )

    def _publish(self, version: _TableVersion) -> StoredTable:
        self._versions.create_text(
            _version_filename(version.number), json.dumps(asdict(version))
        )
        self._mark_used(version)
        return self

    def _mark_used(self, version: _TableVersion) -> None:
        for write_folder, partition in list(self._own):
            if _get_write_name(write_folder) in version.writes.get(partition, ()):
                self._own[write_folder, partition] = version.number

    def _add(
        self, rows: DataFrame, schema: StructType, notes: TableMetadata | None
    ) -> StoredTable:
        # Skip compaction for an unpartitioned log, since it would rewrite the full history.
        if self.partition_by or self.keys:
            self.compact(MAX_WRITES_PER_DAY).free(VERSIONS_KEPT)
        version = self._next(schema, notes)
        for partition, names in self._write(rows).items():
            version.writes[partition] = version.writes.get(partition, []) + names
        return self._publish(version)

    def _write(
        self, rows: DataFrame, rows_per_file: int | None = None
    ) -> dict[str, list[str]]:
        number = self._current().number + 1
        write_folder = OwnedFolder(
            self.spark, f"{self.path}/data/{_WRITE}={number:09d}-"
        )
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = rows.write.option("maxRecordsPerFile", rows_per_file or 0)
        writer.partitionBy(*self.partition_by).parquet(
            write_folder.path, compression=COMPRESSION
        )
        partitions = write_folder.names() if self.partition_by else [_WHOLE_TABLE]
        self._own.update(
            {(write_folder, partition): number for partition in partitions}
        )
        return {partition: [_get_write_name(write_folder)] for partition in partitions}

    def _folders(
        self, version: _TableVersion, days: DateKeys | None, skip: int = 0
    ) -> list[str]:
        partitions = (
            version.writes.keys()
            if days is None
            else _get_partition_folders(version, days)
        )
        return [
            f"{self.path}/data/{_WRITE}={name}/{partition}".rstrip("/")
            for partition in sorted(partitions)
            for name in version.writes.get(partition, [])[skip:]
        ]

    def _are_small(self, folders: list[str]) -> bool:
        """Return whether the writes containing ``folders`` total at most ``SMALL_WRITE_BYTES``."""
        data_path = f"{self.path}/data"
        writes = {
            folder.removeprefix(f"{data_path}/").partition("/")[0] for folder in folders
        }
        sizes = map(Folder(self.spark, data_path).size, writes)
        return all(total <= SMALL_WRITE_BYTES for total in accumulate(sizes))

    def _rows(self, version: _TableVersion, folders: list[str]) -> DataFrame:
        rows = self._load(version, folders)
        return rows.filter(col(_WITHDRAWN).isNull()) if version.keys else rows

    def _withdrawals(self, version: _TableVersion, folders: list[str]) -> DataFrame:
        tombstones = self._load(version, folders).filter(col(_WITHDRAWN))
        return tombstones.select(*version.keys, col(_WRITE).alias("_by"))

    def _load(self, version: _TableVersion, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema).add(_WRITE, "string")
        if version.keys:
            schema.add(_WITHDRAWN, "boolean")
        if not folders:
            null_cols = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*folders)


@dataclass(frozen=True)
class UnmergedTableView:
    """A view of ``table`` with no tombstone join, for readers that resolve current rows themselves."""

    table: StoredTable

    @property
    def partition_by(self) -> tuple[str, ...]:
        return self.table.partition_by

    def read(self, days: DateKeys | None, where: Column) -> DataFrame:
        return self.table.read_written(days, where)


def _apply_tombstones(
    rows: DataFrame, tombstones: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Drop rows deleted by a later write. Return the rest as (unshuffled rows, joined rows)."""
    unaffected_df, candidate_df = split_by_bloom_filter(rows, tombstones, keys)
    latest_tombstones = tombstones.groupBy(*keys).agg(F.max("_by").alias("_by"))
    is_current = coalesce(col("_by") <= col(_WRITE), lit(True))
    return unaffected_df, join_on(candidate_df, latest_tombstones, keys, "left").filter(
        is_current
    ).drop("_by")


def _get_write_name(write_folder: OwnedFolder) -> str:
    return write_folder.path.rpartition("=")[2]


def _version_filename(number: int) -> str:
    return f"{number:09d}.json"


def _get_partition_folders(version: _TableVersion, days: DateKeys) -> set[str]:
    return {
        f"{version.divided_by}={_NULL_FOLDER if day is None else day}" for day in days
    }


def _parse_partition_value(folder: str) -> int | None:
    value = folder.partition("=")[2]
    return None if value == _NULL_FOLDER else int(value)
