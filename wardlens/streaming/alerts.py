"""Alerts for patient calls that are not answered in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from wardlens.plans.events.calls import select_call_events, match_responses
from wardlens.sources.buckets import SUMMARY_BUCKETS
from wardlens.sources.folders import output_folder
from wardlens.sources.warehouse import WarehouseSource
from wardlens.streaming.files import REPLAY_BATCHES
from wardlens.streaming.live import GroupRecomputeTable

WAIT_LIMIT_SECONDS = 300


class LiveOverdueCalls(GroupRecomputeTable):
    """Tracks calls that are still ``unanswered`` or were answered ``late`` (over ``limit`` seconds).

    A response may arrive before its call or long after it. An alert is updated or retracted as
    soon as late-arriving events invalidate it.
    """

    group = ("summary_id",)
    buckets = SUMMARY_BUCKETS

    def __init__(
        self,
        spark: SparkSession,
        source: WarehouseSource,
        folder: str,
        limit: int = WAIT_LIMIT_SECONDS,
    ) -> None:
        super().__init__(spark, source, folder)
        self.limit = limit

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_call_events(stream, self.warehouse)

    def compute(self, events: DataFrame) -> DataFrame:
        wait_seconds = col("wait_seconds")
        status = when(wait_seconds.isNull(), "unanswered").when(
            wait_seconds > self.limit, "late"
        )
        calls = (
            match_responses(events).drop("responder_key").withColumn("status", status)
        )
        return calls.filter(isnotnull("status"))


def stream_overdue_calls(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    limit: int = WAIT_LIMIT_SECONDS,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Replay the fact table through :class:`LiveOverdueCalls` and return the active alerts."""
    folder = output_folder(spark, output, "live_overdue_calls")
    return LiveOverdueCalls(spark, source, folder, limit).replay(batches)
