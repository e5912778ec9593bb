"""Transform visits into report rows. All time labels come from ``dim_time``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    when,
)

from wardlens.functions.labels import duration_label, hour_label
from wardlens.functions.predicates import all_not_null
from wardlens.operators.joins import union_all

HOUR_OF_DAY = "hour_of_day_military"

_HOUR_LABEL_COLUMNS = HOUR_OF_DAY, "hour_of_day_ampm", "ampm"


def with_start_hour(visits: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add the start hour of each visit. Visits with an unknown start time are dropped."""
    hours = _filter_valid_hours(dim_time).select(
        col("time_key").alias("start_key"), *_HOUR_LABEL_COLUMNS
    )
    return visits.join(hours, "start_key")


def with_start_second(visits: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add ``start_second``, counted from midnight. Visits with an unknown start time are dropped."""
    seconds = dim_time.select(
        col("time_key").alias("start_key"),
        col("seconds_past_midnight").alias("start_second"),
    )
    return visits.join(seconds.filter(col("start_second") >= 0), "start_key")


def starts_between(start: Column | int, end: Column | int) -> Column:
    """Return whether ``start_second`` is in the half-open interval ``[start, end)``."""
    return (col("start_second") >= start) & (col("start_second") < end)


def build_hour_axis(dim_time: DataFrame) -> DataFrame:
    """Return one row per combination of hour and label, with the number of ``seconds`` it covers."""
    return (
        _filter_valid_hours(dim_time)
        .groupBy(*_HOUR_LABEL_COLUMNS)
        .agg(count("*").alias("seconds"))
    )


def hour_label_agg() -> Column:
    """Return the aggregate expression for ``hours``, the group's hour label."""
    return hour_label(F.max("hour_of_day_ampm"), F.max("ampm")).alias("hours")


def count_distinct_starts() -> Column:
    """Return the aggregate expression for ``num_of_staff``, the count of distinct start seconds.

    An hour has at most 3600 values, so ``collect_set`` is safe and avoids the extra shuffle of a
    distinct count.
    """
    return size(collect_set("start_key")).cast("bigint").alias("num_of_staff")


def build_hourly_report(
    visit_starts: DataFrame, hour_axis: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Count distinct start seconds per bed and hour, and add the filler rows.

    ``visit_starts`` comes from :func:`with_start_hour`. ``hour_axis`` comes from
    :func:`build_hour_axis`, repeated for each value of ``group_keys``. Two staff members who enter
    in the same second count once.

    A filler row has a null bed and a count of 0, and keeps its hour on the chart. It represents the
    seconds in which no visit starts and takes its label from them. To find those seconds without a
    second pass over the visits, each start is also counted under the filler row's null location.
    """
    has_location = all_not_null("location_key")
    exploded_starts = visit_starts.withColumn(
        "location_key", explode(array("location_key", lit(None)))
    )
    hourly_counts = (
        union_all([exploded_starts, hour_axis])
        .groupBy(*group_keys, "location_key", *_HOUR_LABEL_COLUMNS)
        .agg(
            F.max(when(has_location, col("room_bed"))).alias("room_bed"),
            count_distinct_starts(),
            F.max("seconds").alias("seconds"),
        )
    )
    bed_start_count = F.sum(when(has_location, col("num_of_staff")).otherwise(0))
    return (
        hourly_counts.filter(has_location | (col("num_of_staff") < col("seconds")))
        .groupBy(*group_keys, "location_key", HOUR_OF_DAY)
        .agg(
            F.max("room_bed").alias("room_bed"),
            bed_start_count.alias("num_of_staff"),
            hour_label_agg(),
        )
    )


def aggregate_starts_per_hour(
    visit_starts: DataFrame, bed_keys: Sequence[str]
) -> DataFrame:
    """Return the non-filler rows of :func:`build_hourly_report` per ``bed_keys``, with ``start_keys``."""
    hourly_counts = visit_starts.groupBy(*bed_keys, HOUR_OF_DAY).agg(
        F.max("room_bed").alias("room_bed"),
        hour_label_agg(),
        collect_set("start_key").alias("start_keys"),
    )
    return hourly_counts.withColumn("num_of_staff", size("start_keys").cast("bigint"))


def build_filler_rows(
    hourly_counts: DataFrame, dim_time: DataFrame, hour_axis: DataFrame, group_key: str
) -> DataFrame:
    """Build the filler rows for the output of :func:`aggregate_starts_per_hour`, per ``group_key``."""
    used_seconds = hourly_counts.select(
        group_key, explode("start_keys").alias("start_key")
    ).distinct()
    used_seconds = with_start_hour(used_seconds, dim_time).withColumn(
        "seconds", lit(-1)
    )
    unused_seconds = (
        union_all([hour_axis, used_seconds])
        .groupBy(group_key, *_HOUR_LABEL_COLUMNS)
        .agg(F.sum("seconds").alias("n"))
    )
    filler_groups = unused_seconds.filter(col("n") > 0).groupBy(group_key, HOUR_OF_DAY)
    return filler_groups.agg(hour_label_agg(), lit(0).alias("num_of_staff"))


def with_visit_times(visits: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add ``start_time`` and ``time_in_room`` as formatted strings.

    Visits with no match in ``dim_time``, such as those lasting 24 hours or more, are dropped.
    """
    start_times = dim_time.select(
        col("time_key").alias("start_key"),
        col("time_of_day_military").alias("start_time"),
    )
    durations = dim_time.select(
        col("seconds_past_midnight").cast("bigint").alias("duration"),
        duration_label().alias("time_in_room"),
    )
    return visits.join(start_times, "start_key").join(durations, "duration")


def _filter_valid_hours(dim_time: DataFrame) -> DataFrame:
    return dim_time.filter(col(HOUR_OF_DAY).try_cast("int") >= 0)
