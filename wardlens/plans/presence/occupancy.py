"""Location occupancy: attended time and staff headcounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from wardlens.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_epoch_seconds,
)
from wardlens.functions.records import explode_structs, make_struct
from wardlens.operators.hot_groups import HotGroups, per_group
from wardlens.operators.ordered import OrderedGroups, RunningSum
from wardlens.operators.spans import split_spans, staff_spans, trim_overlaps
from wardlens.sources.warehouse import WarehouseSource, Warehouse

_LOCATION_DAY_KEYS = ["location_key", "day"]


def attended_time(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count seconds and continuous periods with identified staff present, per location and day."""
    disjoint_spans = trim_overlaps(
        _split_spans_by_slot(spark, source, SECONDS_PER_DAY, "day").drop("staff_key"),
        _LOCATION_DAY_KEYS,
    )
    return disjoint_spans.aggregate(
        [],
        _total_seconds().alias("attended_seconds"),
        count_if("opens").alias("stretch_count"),
    ).select("location_key", _calendar_day(), "attended_seconds", "stretch_count")


def presence_by_hour(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Aggregate staff time per location and clock hour, splitting stays at hour boundaries.

    One person's overlapping stays count once, so nobody adds more than 3600 seconds to an hour.
    """
    keys = ["location_key", "hour"]

    def aggregate_presence(pieces: DataFrame, hot: HotGroups | None) -> DataFrame:
        disjoint_spans = trim_overlaps(pieces, [*keys, "staff_key"], hot)
        return (
            disjoint_spans.aggregate([], _total_seconds().alias("seconds"))
            .groupBy(*keys)
            .agg(
                count("*").alias("staff_count"), F.sum("seconds").alias("staff_seconds")
            )
        )

    hourly_totals = per_group(
        _split_spans_by_slot(spark, source, SECONDS_PER_HOUR, "hour"),
        keys,
        aggregate_presence,
    )
    hour_start = from_epoch_seconds(col("hour")).alias("hour_start")
    return hourly_totals.select(
        "location_key", hour_start, "staff_count", "staff_seconds"
    )


def peak_occupancy(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the peak headcount and the time with two or more present, per location and day."""
    peaks = per_group(
        _split_spans_by_slot(spark, source, SECONDS_PER_DAY, "day"),
        _LOCATION_DAY_KEYS,
        _compute_peak_occupancy,
    )
    return peaks.select(
        "location_key", _calendar_day(), "peak_staff", "peak_at", "shared_seconds"
    )


def _compute_peak_occupancy(pieces: DataFrame, hot: HotGroups | None) -> DataFrame:
    """Compute peaks from a running headcount; within a second, exits sort before entries."""
    disjoint_spans = trim_overlaps(
        pieces, [*_LOCATION_DAY_KEYS, "staff_key"], hot
    ).rows()
    endpoints = explode_structs(
        make_struct(second=col("start"), change=1),
        make_struct(second=col("end"), change=-1),
    )
    deltas = disjoint_spans.select(*_LOCATION_DAY_KEYS, endpoints)
    second = col("second")
    change = col("change")
    headcount = col("heads")
    # Shared time starts when the headcount rises to 2 and ends when it drops back to 1.
    is_shared_boundary = ((change == 1) & (headcount == 2)) | (
        (change == -1) & (headcount == 1)
    )
    # Pack headcount and time into one sort key: highest headcount first, then earliest time.
    peak_sort_key = F.max(headcount * SECONDS_PER_DAY - (second - col("day")))
    return (
        OrderedGroups.of(deltas, _LOCATION_DAY_KEYS, ["second", "change"], hot)
        .scan(heads=RunningSum(change))
        .aggregate(
            [],
            F.max(headcount).alias("peak_staff"),
            from_epoch_seconds(
                col("day") + F.max(headcount) * SECONDS_PER_DAY - peak_sort_key
            ).alias("peak_at"),
            F.sum(when(is_shared_boundary, -change * second).otherwise(0)).alias(
                "shared_seconds"
            ),
        )
    )


def _split_spans_by_slot(
    spark: SparkSession, source: WarehouseSource, slot_seconds: int, slot_column: str
) -> DataFrame:
    spans = staff_spans(Warehouse.of(spark, source).events)
    return split_spans(
        spans.select("location_key", "staff_key", "start", "end"),
        slot_seconds,
        slot_column,
    )


def _total_seconds() -> Column:
    return F.sum(col("end") - col("start"))


def _calendar_day() -> Column:
    return from_epoch_seconds(col("day")).cast("date").alias("calendar_day")
