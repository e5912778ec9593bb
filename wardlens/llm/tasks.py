"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.folders import Folder, output_folder

Batches = Iterator[pa.RecordBatch]

# Vectorized code needs a few tens of bytes per byte of text, so this bounds worker memory.
TEXT_BYTES_PER_BATCH = 4 * 2**20

_ARCHIVE = "wardlens-tasks.zip"

# Adding a second file with the same name would fail every later task in the application.
_ship_lock = threading.Lock()


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``task`` with ``mapInArrow``, shipping this library first so executors can import it."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(partial(_run_and_release_memory, task), schema)


def sum_partition_arrays(
    rows: DataFrame, task: Callable[[Batches], np.ndarray], zeros: np.ndarray
) -> np.ndarray:
    """Sum the arrays, shaped like ``zeros``, that ``task`` returns for each partition.

    Spark sums element-wise, so the driver collects one array regardless of the partition count.
    """
    value_type = "double" if zeros.dtype.kind == "f" else "long"
    partial_sums = map_batches(
        rows, partial(_emit_nonzero_cells, task), f"cell long, value {value_type}"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = zeros.copy()
    total.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return total


def _emit_nonzero_cells(
    task: Callable[[Batches], np.ndarray], batches: Batches
) -> Batches:
    values = task(batches).ravel()
    nonzero_indices = np.flatnonzero(values)
    yield pa.record_batch({"cell": nonzero_indices, "value": values[nonzero_indices]})


def _run_and_release_memory(
    task: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    for batch in task(batches):
        pa.default_memory_pool().release_unused()
        yield batch
    release_memory()


def released(result: pa.Table) -> pa.Table:
    """Release the memory used to compute one group's ``result``, then return it unchanged."""
    release_memory()
    return result


def release_memory() -> None:
    """Return freed memory to the operating system.

    Spark reuses idle Python workers for later tasks. Each worker's allocator would otherwise retain
    its peak batch allocation, all of which counts against the executor's memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors, once per application, so they need not install it."""
    package_dir = Path(__file__).parents[1]
    context = spark.sparkContext
    with _ship_lock:
        if package_dir.is_dir() and not any(
            file.endswith(_ARCHIVE) for file in context.listFiles
        ):
            folder = output_folder(spark, None, "code")
            Folder(spark, folder).create(_ARCHIVE, _zip_package(package_dir))
            context.addPyFile(f"{folder}/{_ARCHIVE}")


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    size: int = TEXT_BYTES_PER_BATCH,
) -> Batches:
    """Slice batches so that each has about ``size`` bytes in ``column``. Rows are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        starts = np.unique(cumulative_bytes // size, return_index=True)[1].tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
