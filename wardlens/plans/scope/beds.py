"""Bed-to-unit assignments over time. A unit is the set of same-named zones in a facility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub

from wardlens.functions.clock import TimestampLike, timestamp_literal
from wardlens.functions.labels import bed_label
from wardlens.functions.predicates import all_not_null, is_bed
from wardlens.functions.text import normalize_for_match
from wardlens.operators.periods import PERIOD_COLUMNS, intersect_periods, merge_periods
from wardlens.plans.scope.days import get_versions
from wardlens.sources.folders import materialize
from wardlens.sources.warehouse import WarehouseSource, Warehouse

UNIT_KEYS = ["facility_key", "unit_name"]
UNIT_BED_KEYS = [*UNIT_KEYS, "location_key"]
FACILITY_BED_KEYS = ["facility_key", "location_key"]


def get_bed_versions(
    warehouse: Warehouse, at: Column | None = None, strict: bool = False
) -> DataFrame:
    """Join zone, zone-location and bed versions, intersecting their validity periods.

    Returns ``facility_key``, ``unit_name``, ``location_key``, ``room_bed`` and the period columns.
    Periods for the same bed may overlap.
    """
    zones = (
        get_versions(warehouse, "dim_zone", at)
        .filter(all_not_null("zone_name", "facility_key"))
        .withColumn("unit_name", normalize_for_match(col("zone_name")))
        .select("zone_key", *UNIT_KEYS, *PERIOD_COLUMNS)
    )
    zone_locations = get_versions(warehouse, "dim_zone_location", at).select(
        "zone_key", "location_key", *PERIOD_COLUMNS
    )
    beds = (
        get_versions(warehouse, "dim_location", at)
        .filter(is_bed(strict))
        .select("location_key", bed_label().alias("room_bed"), *PERIOD_COLUMNS)
    )
    # Deduplicate zones and beds first to avoid join fan-out against duplicate zone-location rows.
    joined = intersect_periods(zone_locations, zones.distinct(), "zone_key")
    joined = intersect_periods(joined, beds.distinct(), "location_key")
    return joined.select(*UNIT_BED_KEYS, "room_bed", *PERIOD_COLUMNS)


def get_bed_periods(warehouse: Warehouse, keys: list[str]) -> DataFrame:
    """Merge validity periods by ``keys``, a subset of the :func:`get_bed_versions` columns.

    The result is materialized so that joins to the fact table are planned using its actual size.
    """
    return materialize(merge_periods(get_bed_versions(warehouse), keys))


def unit_beds(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    as_of: TimestampLike,
    strict: bool = False,
) -> DataFrame:
    """Return the beds in each unit at ``as_of``.

    A location may have multiple units and labels. With ``strict``, a non-numeric bed name fails
    the job instead of being skipped.
    """
    beds = get_bed_versions(
        Warehouse.of(spark, source), timestamp_literal(as_of), strict
    )
    return beds.select(*UNIT_BED_KEYS, "room_bed").distinct()


def unit_bed_periods(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the contiguous, inclusive date ranges during which each bed belonged to a unit."""
    periods = merge_periods(
        get_bed_versions(Warehouse.of(spark, source)), UNIT_BED_KEYS
    )
    return periods.filter(col("valid_from") < col("valid_to")).select(
        *UNIT_BED_KEYS,
        col("valid_from").cast("date").alias("first_day"),
        date_sub(col("valid_to").cast("date"), 1).alias("last_day"),
    )
