"""Streaming sources backed by Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.tables import StoredTable
from wardlens.sources.warehouse import Warehouse

REPLAY_BATCHES = 3

# Target one file per core in each batch, unless files would have fewer rows than this.
_ROWS_PER_TASK = 75_000
_MIN_FILES_PER_BATCH = 2


def stream_folder(
    spark: SparkSession,
    table_name: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema for ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def replay_table(
    warehouse: Warehouse, table_name: str, staging_folder: str, batches: int
) -> DataFrame:
    """Replay a stored table as an unordered stream of ``batches`` micro-batches or slightly more.

    Plain Parquet tables with enough files are streamed in place. Other tables are split into files
    in ``staging_folder`` only once, so an interrupted replay resumes from the same files.
    """
    df = warehouse.table(table_name)
    folder = warehouse.parquet_path(table_name)
    staging_table = StoredTable(warehouse.spark, staging_folder)
    if not staging_table.exists() and (
        folder is None or len(df.inputFiles()) < batches
    ):
        staging_table.replace(df, rows_per_file=_compute_rows_per_file(df, batches))
    if staging_table.exists():
        df, (folder,) = staging_table.read(), staging_table.folders()
    num_files = len(df.inputFiles())
    files_per_batch = math.ceil(num_files / batches)
    if files_per_batch * (batches - 1) >= num_files:
        files_per_batch = max(1, num_files // batches)
    return stream_folder(warehouse.spark, table_name, folder, files_per_batch)


def _compute_rows_per_file(df: DataFrame, batches: int) -> int:
    rows_per_batch = df.count() / batches
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        rows_per_batch // _ROWS_PER_TASK,
    )
    return math.ceil(rows_per_batch / max(num_tasks, _MIN_FILES_PER_BATCH))
