"""Staff movement across locations: shifts, moves and badge conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from wardlens.functions.clock import SECONDS_PER_HOUR, from_epoch_seconds
from wardlens.functions.records import make_struct
from wardlens.operators.ordered import OrderedGroups, Lag, RunningMax
from wardlens.operators.overlaps import once_per_pair, pair_overlaps
from wardlens.operators.spans import staff_spans
from wardlens.sources.folders import materialize
from wardlens.sources.schemas import FACT_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse


def staff_shifts(
    spark: SparkSession, source: WarehouseSource, *, rest: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Sessionize each person's presence, at any location, into shifts with gaps under ``rest``."""
    is_shift_start = coalesce(col("start") - col("reach") >= rest, lit(True))
    is_new_span = ~col(FACT_KEY).eqNullSafe(col("previous_key"))
    shifts = (
        _order_spans_by_staff(Warehouse.of(spark, source).events)
        .scan(
            reach=RunningMax(col("end"), include_current=False),
            previous_key=Lag(col(FACT_KEY)),
        )
        .scan(shift_start=RunningMax(when(is_shift_start, col("start"))))
        .aggregate(
            ["shift_start"],
            F.max("end").alias("shift_end"),
            count_if(is_new_span).alias("span_count"),
            count_distinct("location_key").alias("location_count"),
        )
    )
    time_columns = "shift_start", "shift_end"
    return shifts.withColumns(
        {name: from_epoch_seconds(col(name)) for name in time_columns}
    )


def staff_moves(
    spark: SparkSession, source: WarehouseSource, *, within: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count direct staff moves between locations that take at most ``within`` seconds."""
    lagged_spans = _order_spans_by_staff(Warehouse.of(spark, source).events).scan(
        from_location=Lag(col("location_key")), left_at=Lag(col("end"))
    )
    transit_seconds = col("start") - col("left_at")
    return (
        lagged_spans.rows()
        .filter(
            (col("from_location") != col("location_key")) & (transit_seconds <= within)
        )
        .groupBy("from_location", col("location_key").alias("to_location"))
        .agg(
            count("*").alias("move_count"),
            count_distinct("staff_key").alias("staff_count"),
            F.sum(greatest(transit_seconds, lit(0))).alias("transit_seconds"),
        )
    )


def badge_conflicts(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Find one person's overlapping stays at two locations (signal bleed or a shared badge)."""
    spans = materialize(
        _select_staff_spans(Warehouse.of(spark, source).events).distinct()
    )
    pairs = pair_overlaps(spans, spans, ["staff_key"], differing=["location_key"])
    stay_a, stay_b = (
        make_struct(key=col(f"{side}_{FACT_KEY}"), at=col(f"{side}_location_key"))
        for side in "ab"
    )
    first = least(stay_a, stay_b)
    second = greatest(stay_a, stay_b)
    return once_per_pair(pairs, FACT_KEY).select(
        first["key"].alias("first_key"),
        second["key"].alias("second_key"),
        "staff_key",
        first["at"].alias("first_location"),
        second["at"].alias("second_location"),
        (col("end") - col("start")).alias("overlap_seconds"),
    )


def _select_staff_spans(events: DataFrame) -> DataFrame:
    return staff_spans(events).select(
        "staff_key", "start", "end", FACT_KEY, "location_key"
    )


def _order_spans_by_staff(events: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(
        _select_staff_spans(events), ["staff_key"], ["start", FACT_KEY]
    )
