"""Streaming table of the latest staff stay at each location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.predicates import all_not_null, is_attributed, is_stay
from wardlens.session import STATE_ON_DISK, settings
from wardlens.sources.folders import materialize, output_folder
from wardlens.sources.schemas import FACT_KEY
from wardlens.sources.tables import StoredTable
from wardlens.sources.warehouse import WarehouseSource
from wardlens.streaming.files import REPLAY_BATCHES
from wardlens.streaming.live import LiveTable

_DISPLAY_COLUMNS = ["staff_key", "service_level_key", "in_room_duration"]


class LiveLocationBoard(LiveTable):
    """Live table of the latest attributed stay and the attributed stay count per location.

    Uses Spark's state store, since it needs only one small value per fact key and per location.
    Partial aggregation combines a hot location's rows within each task before its single state
    row is updated.

    ``state_partitions`` sets the number of state store partitions and defaults to the session's
    shuffle partition count. Spark cannot change it after the query first starts.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        source: WarehouseSource,
        folder: str,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(spark, source, folder)
        self.state_partitions = state_partitions or spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        self.table = StoredTable(spark, f"{self.folder}/table", keys=["location_key"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_stay = F.max(
            struct(col("event_time").alias("last_at"), FACT_KEY, *_DISPLAY_COLUMNS)
        )
        return (
            stream.filter(
                all_not_null("location_key", "event_time") & is_stay() & is_attributed()
            )
            .dropDuplicates([FACT_KEY])
            .groupBy("location_key")
            .agg(latest_stay.alias("latest"), count("*").alias("stay_count"))
            .select("location_key", "latest.*", "stay_count")
            .drop(FACT_KEY)
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        # Deduplication state is unbounded, so store it on disk rather than on the heap.
        # The query captures these settings at startup and retains them after the block exits.
        partition_conf = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        with settings(stream.sparkSession, STATE_ON_DISK | partition_conf):
            return super().start(stream, every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        self.table.revise(updates, updates)

    def read(self) -> DataFrame:
        return self.table.read()


def stream_location_board(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the fact table through :class:`LiveLocationBoard` and return the final board."""
    folder = output_folder(spark, output, "live_board")
    return LiveLocationBoard(spark, source, folder).replay(batches)
