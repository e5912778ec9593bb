"""Time-based table partitioning, so that a batch reads and compacts only the hours it affects."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, least, lit, sequence

from wardlens.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_to_multiple,
)
from wardlens.sources.tables import StoredTable

QUARTER, SLOT = "quarter_day", "slot"

# Each interval uses the narrowest width at which it is at most _SLOTS_PER_SPAN slots long.
_SLOT_WIDTHS = [SECONDS_PER_HOUR, SECONDS_PER_DAY, 1024 * SECONDS_PER_DAY]
_SLOTS_PER_SPAN = 4


def quarter_day_index(date_key: Column, second: Column) -> Column:
    """Return an index for each six-hour period of a date key. ``second`` is clamped to the day."""
    quarter = least(greatest(floor(second / (SECONDS_PER_DAY // 4)), lit(0)), lit(3))
    return 10 * date_key.cast("long") + quarter


def explode_time_slots(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per overlapping ``slot``. Wider slots limit the fan-out."""
    duration = col("end") - col("start")
    level = sum(
        (duration > _SLOTS_PER_SPAN * width).cast("int") for width in _SLOT_WIDTHS[:-1]
    )
    width = lit(_SLOT_WIDTHS)[level]
    first_slot = floor(col("start") / width)
    last_slot = floor((col("end") - 1) / width)
    exploded_df = intervals.withColumn(SLOT, explode(sequence(first_slot, last_slot)))
    return exploded_df.withColumn(SLOT, col(SLOT) * len(_SLOT_WIDTHS) + level)


def read_overlapping_slots(table: StoredTable, intervals: DataFrame) -> DataFrame:
    """Read the slots of ``table`` that overlap ``intervals``. One row per hour is collected."""
    hours = sorted(
        intervals.groupBy(floor_to_multiple(col("start"), SECONDS_PER_HOUR))
        .agg(F.max("end"))
        .collect()
    )
    starts = [start for start, _ in hours]
    running_max_end = [0, *accumulate((end for _, end in hours), max)]

    def has_overlap(slot: int) -> bool:
        slot_index, level = divmod(slot, len(_SLOT_WIDTHS))
        slot_start = slot_index * _SLOT_WIDTHS[level]
        return (
            running_max_end[bisect_left(starts, slot_start + _SLOT_WIDTHS[level])]
            > slot_start
        )

    return table.read(list(filter(has_overlap, table.days())))
