"""Stay intervals and overlap counts between different people's stays.

This analysis interprets ``in_room_duration`` in a configurable ``unit``. The default is hours,
although the visit reports interpret the same column as seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from wardlens.functions.clock import (
    UNIT_SECONDS,
    add_seconds,
    floor_to_multiple,
    from_epoch_seconds,
    to_epoch_seconds,
)
from wardlens.functions.predicates import all_not_null, is_stay, is_known_key
from wardlens.functions.records import explode_structs, make_struct
from wardlens.operators.overlaps import count_overlaps
from wardlens.sources.schemas import FACT_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# Stays and their overlaps are only counted if they last more than this many units.
DURATION_THRESHOLD = 2


def stay_intervals(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    longer_than: int = DURATION_THRESHOLD,
    unit: str = "hour",
) -> DataFrame:
    """Return the start and end of each stay by identified staff exceeding ``longer_than`` units."""
    duration_seconds = col("in_room_duration").cast("bigint") * _seconds_per_unit(unit)
    stays = Warehouse.of(spark, source).events.filter(
        is_stay(longer_than) & is_known_key("staff_key")
    )
    return stays.select(
        "location_key",
        "event_time",
        "staff_key",
        add_seconds(col("event_time"), duration_seconds).alias("end_time"),
        FACT_KEY,
        "service_level_key",
    )


def co_presence(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    longer_than: int = DURATION_THRESHOLD,
    unit: str = "hour",
) -> DataFrame:
    """Count ordered pairs of overlapping stays by different people or roles, per location.

    The second stay must start during the first, and more than ``longer_than`` unit boundaries
    must lie between that start and the earlier end. Stays with equal starts count in both orders.

    A busy station has billions of such pairs, so they are counted by inclusion-exclusion and never
    materialized: all pairs, minus same-person pairs, plus same-person pairs with different roles.
    """
    if longer_than < 0:
        raise ValueError("longer_than must not be negative")
    unit_seconds = _seconds_per_unit(unit)
    stays = stay_intervals(spark, source, longer_than=longer_than, unit=unit)
    # Every stay already exceeds the threshold, so the overlap only bounds the second stay's start.
    start_cutoff = from_epoch_seconds(
        floor_to_multiple(to_epoch_seconds(col("end_time")), unit_seconds)
        - longer_than * unit_seconds
    )
    staff_key = col("staff_key")
    role_key = col("service_level_key")
    # Count each stay in three grouping sets: overall, by person, and by person and role. The last
    # only uses stays with a non-null role, so the placeholder for null roles is arbitrary.
    grouping_sets = explode_structs(
        make_struct(person=None, role=None),
        make_struct(person=staff_key, role=None),
        make_struct(person=staff_key, role=coalesce(role_key, lit(0))),
    )
    spans = stays.filter(all_not_null("location_key", "event_time")).select(
        "location_key",
        staff_key,
        role_key,
        col("event_time").alias("start"),
        start_cutoff.alias("end"),
    )
    counts = count_overlaps(
        spans.select("*", grouping_sets),
        ["location_key", "person", "role"],
        {"pairs": lit(True), "pairs_with_roles": role_key.isNotNull()},
    )
    signed_count = (
        when(isnull("person"), col("pairs"))
        .when(isnull("role"), col("pairs_with_roles") - col("pairs"))
        .otherwise(-col("pairs_with_roles"))
    )
    totals = counts.groupBy("location_key").agg(
        F.sum(signed_count).alias("overlap_count")
    )
    return totals.filter(col("overlap_count") > 0).select(
        "overlap_count", "location_key"
    )


def co_presence_seconds(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    longer_than: int = DURATION_THRESHOLD,
) -> DataFrame:
    """Run :func:`co_presence` with durations in seconds, matching the visit reports."""
    return co_presence(spark, source, longer_than=longer_than, unit="second")


def _seconds_per_unit(unit: str) -> int:
    if unit not in UNIT_SECONDS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_SECONDS)}, not {unit!r}")
    return UNIT_SECONDS[unit]
