"""CSV exports for external consumers, at paths that are stable across runs::

    <export>/group_date_key=20131120/facility_key=1/part-00000.csv

Re-exporting a day overwrites each of its files atomically. Exported files and folders are never
deleted: a file that is no longer needed is truncated to its header.
"""

from __future__ import annotations

import json
import re
import threading
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.sources.delimited import text_reader, text_writer
from wardlens.sources.folders import Folder, OwnedFolder
from wardlens.sources.schemas import DATE_KEY
from wardlens.sources.tables import DateKeys, TableMetadata

_NOTES, _SCHEMA = "_notes.json", "schema"
_PART_FILE_PATTERN = re.compile(r"part-\d+\.csv")


class TextExport:
    """A CSV export partitioned by date key and ``recipient_col``; neither may be null."""

    def __init__(self, spark: SparkSession, path: str, recipient_col: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._levels = (DATE_KEY, recipient_col)
        self._root = Folder(spark, self.path)
        self._noting = threading.Lock()

    def days(self) -> list[int]:
        partitions = (name.partition("=") for name in self._root.names())
        return [int(value) for column, _, value in partitions if column == DATE_KEY]

    def notes(self) -> TableMetadata:
        return (
            json.loads(self._root.read_text(_NOTES))
            if self._root.exists(_NOTES)
            else {}
        )

    def note(self, notes: TableMetadata) -> TextExport:
        """Merge ``notes`` into the export's metadata file. Entries set to ``None`` are removed."""
        with self._noting:
            metadata = {
                k: v for k, v in (self.notes() | notes).items() if v is not None
            }
            self._root.update_text(_NOTES, json.dumps(metadata))
        return self

    def replace(
        self, df: DataFrame, days: DateKeys, notes: TableMetadata | None = None
    ) -> TextExport:
        """Overwrite the ``days`` partitions with ``df``, then save ``notes`` as metadata.

        All rows are written to a staging folder first, so a failed Spark job changes nothing.
        """
        header = ",".join(df.drop(*self._levels).columns) + "\n"
        staging = OwnedFolder(self.spark, f"{self.path}/_drafts-")
        try:
            rebalanced_df = df.hint("rebalance", *self._levels)
            text_writer(rebalanced_df).partitionBy(*self._levels).save(staging.path)
            for partition in (f"{DATE_KEY}={day}" for day in days):
                staged, existing = (
                    Folder(self.spark, f"{root}/{partition}")
                    for root in (staging.path, self.path)
                )
                for recipient in {*staged.names(), *existing.names()}:
                    self._update(f"{partition}/{recipient}", staging.path, header)
        finally:
            staging.discard()
        return self.note({_SCHEMA: df.schema.toNullable().jsonValue(), **(notes or {})})

    def read(self, days: DateKeys) -> DataFrame:
        """Read the exported rows for the given days."""
        schema = StructType.fromJson(self.notes()[_SCHEMA])
        folders = [
            f"{self.path}/{DATE_KEY}={day}" for day in self.days() if day in days
        ]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = text_reader(self.spark, schema).option("basePath", self.path)
        return reader.load(folders).select(*schema.names)

    def _update(self, folder: str, staging_path: str, header: str) -> None:
        target = Folder(self.spark, f"{self.path}/{folder}")
        staged = Folder(self.spark, f"{staging_path}/{folder}").names()
        existing = target.names()
        for index, (staged_file, _) in enumerate(
            zip_longest(staged, filter(_PART_FILE_PATTERN.fullmatch, existing))
        ):
            name = f"part-{index:05d}.csv"
            if staged_file:
                target.update_from(name, f"{staging_path}/{folder}/{staged_file}")
            else:
                target.update_text(name, header)
