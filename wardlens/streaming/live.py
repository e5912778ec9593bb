"""Base classes for live tables: query setup, checkpointing and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wardlens.operators.joins import join_on
from wardlens.session import run_concurrently
from wardlens.sources.buckets import BUCKET_COLUMN, KeyBuckets
from wardlens.sources.folders import materialize, materialization_scope
from wardlens.sources.schemas import FACT_TABLE
from wardlens.sources.tables import StoredTable
from wardlens.sources.warehouse import WarehouseSource, Warehouse
from wardlens.streaming.files import REPLAY_BATCHES, replay_table

BATCH_COLUMN = "batch"


class LiveTable(ABC):
    """A stored table maintained by a streaming query, with all recovery state in ``folder``.

    ``source`` provides the dimension tables, which are assumed to be static.
    """

    follows: ClassVar[str] = FACT_TABLE
    output_mode: ClassVar[str] = "append"

    def __init__(
        self, spark: SparkSession, source: WarehouseSource, folder: str
    ) -> None:
        self.spark = spark
        self.warehouse = Warehouse.of(spark, source)
        self.folder = str(folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared batch. Must be idempotent, as Spark may retry it after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes all
        available data and stops.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with materialization_scope():
                self.apply(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def replay(self, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay the warehouse's source table as a stream and return the resulting table."""
        stream = replay_table(
            self.warehouse, self.follows, f"{self.folder}/inbox", batches
        )
        self.start(stream).awaitTermination()
        return self.read()


class GroupRecomputeTable(LiveTable):
    """A live table whose rows for one group depend only on that group's events.

    Events are appended to a log table rather than kept in per-key state, which would require a
    single task to hold an entire group. Each batch reloads the affected groups, scanning only
    their ``buckets``, then recomputes and replaces their rows.
    """

    group: ClassVar[tuple[str, ...]]
    buckets: ClassVar[KeyBuckets]

    def __init__(
        self, spark: SparkSession, source: WarehouseSource, folder: str
    ) -> None:
        super().__init__(spark, source, folder)
        self.log = StoredTable(
            spark, f"{self.folder}/arrivals", [BUCKET_COLUMN], sort_by=self.group
        )
        self.table = StoredTable(
            spark, f"{self.folder}/table", [BUCKET_COLUMN], (*self.group, BUCKET_COLUMN)
        )

    @abstractmethod
    def compute(self, events: DataFrame) -> DataFrame:
        """Compute the output rows from the full event history of the affected groups."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events = new_events = materialize(
            self.buckets.tag(batch_df.withColumn(BATCH_COLUMN, lit(batch_id)))
        )
        affected_groups = new_events.select(*self.group, BUCKET_COLUMN).distinct()
        metadata = {BATCH_COLUMN: batch_id}
        if self.log.exists():
            prior_events = self.buckets.read_near(self.log, new_events).filter(
                col(BATCH_COLUMN) < batch_id
            )
            events = join_on(
                prior_events, affected_groups, self.group, "left_semi"
            ).unionByName(new_events)

        def append_to_log() -> None:
            if not is_batch_committed(self.log, batch_id):
                self.log.append(new_events, metadata)

        def write_results() -> None:
            results = self.buckets.tag(self.compute(events.drop(BUCKET_COLUMN)))
            if not self.table.exists():
                self.table.append(results, metadata)
            elif not is_batch_committed(self.table, batch_id):
                self.table.revise(affected_groups, results, metadata)

        run_concurrently(self.spark, append_to_log, write_results)

    def read(self) -> DataFrame:
        return self.table.read().drop(BUCKET_COLUMN)


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch has already been committed to ``table``."""
    return table.notes().get(BATCH_COLUMN, -1) >= batch_id
