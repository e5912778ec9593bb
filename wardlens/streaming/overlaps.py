"""Streaming detection of overlapping bedside stays, emitted as soon as both stays arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from wardlens.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_key,
    to_epoch_seconds,
)
from wardlens.operators.hot_groups import HotGroups, per_group
from wardlens.operators.overlaps import pair_overlaps
from wardlens.operators.spans import slots_touched, staff_spans
from wardlens.plans.network.contacts import at_bedside
from wardlens.plans.presence.overlap import DURATION_THRESHOLD
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize, output_folder
from wardlens.sources.schemas import FACT_KEY
from wardlens.sources.slots import (
    QUARTER,
    SLOT,
    quarter_day_index,
    read_overlapping_slots,
    explode_time_slots,
)
from wardlens.sources.tables import StoredTable
from wardlens.sources.warehouse import WarehouseSource
from wardlens.streaming.files import REPLAY_BATCHES
from wardlens.streaming.live import BATCH_COLUMN, LiveTable, is_batch_committed

_STAFF_ROLE_COLUMNS = ["staff_key", "service_level_key"]
_STAY_COLUMNS = [
    "location_key",
    "key",
    *_STAFF_ROLE_COLUMNS,
    "event_time",
    "start",
    "end",
]
_BED_HOUR_KEYS = ["location_key", "hour"]

# Bed-hour groups with at least this many stays use a join instead of an all-pairs comparison.
_HOT_BED_HOUR_THRESHOLD = 1_000


class LiveCoPresence(LiveTable):
    """Live table of ordered pairs of overlapping stays at a bed that differ in staff or role.

    Each stay is logged under every time slot it overlaps. A batch reads only the slots that its
    own stays overlap, whether those stays are recent or arrive days late.
    """

    def __init__(
        self, spark: SparkSession, source: WarehouseSource, folder: str
    ) -> None:
        super().__init__(spark, source, folder)
        self.log = StoredTable(spark, f"{self.folder}/arrivals", [SLOT])
        self.table = StoredTable(spark, f"{self.folder}/table", [QUARTER])

    def prepare(self, stream: DataFrame) -> DataFrame:
        stays = staff_spans(at_bedside(stream, self.warehouse), DURATION_THRESHOLD)
        return stays.withColumnRenamed(FACT_KEY, "key").select(*_STAY_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stays = new_stays = materialize(
            batch_df.withColumn(BATCH_COLUMN, lit(batch_id))
        )
        if self.log.exists():
            stays = new_stays.unionByName(
                read_overlapping_slots(self.log, new_stays).drop(SLOT)
            )

        def append_to_log() -> None:
            if not is_batch_committed(self.log, batch_id):
                self.log.append(explode_time_slots(new_stays), {BATCH_COLUMN: batch_id})

        def write_results() -> None:
            if not is_batch_committed(self.table, batch_id):
                self.table.append(
                    _find_new_pairs(stays, batch_id), {BATCH_COLUMN: batch_id}
                )

        run_concurrently(self.spark, append_to_log, write_results)

    def read(self) -> DataFrame:
        return self.table.read().drop(QUARTER)


def _find_new_pairs(stays: DataFrame, batch_id: int) -> DataFrame:
    """Return pairs involving a stay first seen in this batch, using one shuffle by bed and hour."""
    hourly_stays = stays.select(
        "location_key",
        explode(slots_touched(SECONDS_PER_HOUR)).alias("hour"),
        "key",
        *_STAFF_ROLE_COLUMNS,
        "event_time",
        (col("end") - col("start")).alias("length"),
        (col(BATCH_COLUMN) >= batch_id).alias("is_new"),
    )
    pairs = per_group(
        hourly_stays,
        _BED_HOUR_KEYS,
        _join_overlapping_stays,
        HotGroups.find(hourly_stays, _BED_HOUR_KEYS, _HOT_BED_HOUR_THRESHOLD),
    )

    staff_differs, role_differs = (
        col(f"a_{name}") != col(f"b_{name}") for name in _STAFF_ROLE_COLUMNS
    )
    overlap = least("a_leaves", "b_leaves") - col("b_start")
    is_ordered = col("a_event_time") <= col("b_event_time")
    quarter = quarter_day_index(
        date_key(col("b_event_time")), col("b_start") % SECONDS_PER_DAY
    )
    return pairs.filter(
        (staff_differs | role_differs) & is_ordered & (overlap > DURATION_THRESHOLD)
    ).select(
        "a_key",
        "b_key",
        "location_key",
        overlap.alias("overlap_seconds"),
        quarter.alias(QUARTER),
    )


def _join_overlapping_stays(pieces: DataFrame, hot: HotGroups | None) -> DataFrame:
    """Pair stays by bed and hour, where ``b`` starts in that hour while ``a`` is in progress.

    At least one stay in each pair is new.
    """
    entry_time = to_epoch_seconds(col("event_time"))
    hour = col("hour")
    stays = (
        pieces.groupBy(*pieces.drop("is_new").columns)
        .agg(F.min("is_new").alias("is_new"))
        .withColumns(
            {"leaves": entry_time + col("length"), "begins": entry_time >= hour}
        )
        .withColumns(
            {
                "start": greatest(entry_time, hour),
                "end": least("leaves", hour + SECONDS_PER_HOUR),
            }
        )
    )
    output_columns = ["key", *_STAFF_ROLE_COLUMNS, "event_time", "start", "leaves"]
    if hot is None:
        # With is_new as a join key, new stays match every later start and old stays only new ones.
        join_flags = when(col("is_new"), lit([True, False])).otherwise(lit([True]))
        starts = stays.filter("begins").withColumn("is_new", explode(join_flags))
        pairs = pair_overlaps(
            stays, starts, ["location_key", "is_new"], differing=_STAFF_ROLE_COLUMNS
        )
        return pairs.select(
            "location_key",
            *(f"{side}_{name}" for side in "ab" for name in output_columns),
        )
    collected_stays = collect_list(
        struct(*output_columns, "end", "begins", "is_new")
    ).alias("present")
    return (
        stays.groupBy(*_BED_HOUR_KEYS)
        .agg(collected_stays)
        .select("location_key", "present", explode("present").alias("a"))
        .select("location_key", "a", explode("present").alias("b"))
        .filter(
            "b.begins AND a.start <= b.start AND b.start < a.end AND (a.is_new OR b.is_new)"
        )
        .selectExpr(
            "location_key",
            *(
                f"{side}.{name} AS {side}_{name}"
                for side in "ab"
                for name in output_columns
            ),
        )
    )


def stream_co_presence(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the fact table through :class:`LiveCoPresence` and return all overlapping pairs."""
    folder = output_folder(spark, output, "live_co_presence")
    return LiveCoPresence(spark, source, folder).replay(batches)
