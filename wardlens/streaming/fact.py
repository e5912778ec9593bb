"""Streaming upserts from the raw event feed into the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.ingest.upserts import StoredFact
from wardlens.sources.folders import output_folder
from wardlens.sources.schemas import FACT_COLUMNS
from wardlens.sources.warehouse import WarehouseSource
from wardlens.streaming.files import REPLAY_BATCHES
from wardlens.streaming.live import LiveTable


class LiveFact(LiveTable):
    """Live fact table that merges valid feed records and quarantines rejected ones exactly once.

    It is initialized from the warehouse's fact table. ``feed_id`` identifies a row's source feed
    record, if any.
    """

    follows = "event_feed"

    def __init__(
        self, spark: SparkSession, source: WarehouseSource, folder: str
    ) -> None:
        super().__init__(spark, source, folder)
        self.fact = StoredFact(spark, self.folder, self.warehouse.events)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.fact.merge(batch_df)

    def read(self) -> DataFrame:
        return self.fact.table.read().select(*FACT_COLUMNS, "feed_id")


def stream_event_upserts(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the event feed through :class:`LiveFact` and return the final fact table."""
    return LiveFact(spark, source, output_folder(spark, output, "live_fact")).replay(
        batches
    )
