"""Spark session configuration and concurrent job submission."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression makes building a plan ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default codegen cache holds, and many jobs share them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup for every new key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For steps that each materialize a table, so their shuffle files can be cleaned up immediately.
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

MAX_STEPS_AT_ONCE = 7

TASK_ROWS_SETTING = "spark.wardlens.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Rows use over ten times as much space in a sort or hash table as in a file or shuffle.
_SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_small_tasks_lock = threading.RLock()


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. ``spark-submit`` sets the master."""
    options = {"spark.app.name": "wardlens", **RECOMMENDED, **(overrides or {})}
    return SparkSession.builder.config(map=options).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks needed for each partition of ``rows`` rows to fit in memory."""
    return math.ceil(
        rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


@contextmanager
def use_small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily use small partitions for jobs that sort or count each task's entire input.

    ``rows`` is the approximate number of rows shuffled. A lock serializes threads; otherwise one
    could restore another's temporary settings and leave them in place permanently.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    with _small_tasks_lock:
        num_partitions = max(
            int(spark.conf.get(partitions_key)), estimate_task_count(spark, rows)
        )
        with settings(spark, _SMALL_TASKS | {partitions_key: str(num_partitions)}):
            yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple[Any, ...]:
    """Run independent steps in a thread pool and return their results in order.

    Small jobs underutilize the cluster when run sequentially. Steps inherit the caller's job group.
    If a step fails, any steps that have not started are skipped.
    """
    stop_event = threading.Event()

    def run_step(step: Callable[[], Any]) -> Any:
        try:
            return None if stop_event.is_set() else step()
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(MAX_STEPS_AT_ONCE) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_step), step
            )
            for step in steps
        ]
        try:
            return tuple(future.result() for future in futures)
        finally:
            stop_event.set()
