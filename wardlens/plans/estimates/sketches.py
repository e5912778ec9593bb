"""Distinct counts, quantiles and heavy hitters from mergeable sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from wardlens.functions.predicates import all_not_null, is_stay, is_known_key
from wardlens.operators.joins import union_all, with_group_aggregates
from wardlens.plans.backfill import DayRange, backfill
from wardlens.sources.folders import output_folder
from wardlens.sources.schemas import DATE_KEY
from wardlens.sources.tables import BY_DAY, StoredTable
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# 2**14 registers give a standard error of 0.8%. A low-cardinality sketch uses 4 bytes per staff key.
SKETCH_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_staff_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of staff keys per location and day."""
    stays = events.filter(
        is_stay() & is_known_key("staff_key") & all_not_null("location_key", DATE_KEY)
    )
    sketch = hll_sketch_agg("staff_key", SKETCH_LOG_REGISTERS).alias("sketch")
    return stays.groupBy("location_key", DATE_KEY).agg(sketch)


def estimate_distinct_staff(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge any subset of sketches by ``keys`` and estimate the distinct staff count per group."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("staff_estimate")
    return sketches.groupBy(*keys).agg(estimate).filter(col("staff_estimate") > 0)


def approx_distinct_staff(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate distinct staff counts per location-day, location, day and overall.

    The daily sketches are stored at ``output``, and all four grains are derived from them. Use
    :func:`estimate_distinct_staff` on the stored sketches to query any other period.
    """
    table = StoredTable(spark, output_folder(spark, output, "staff_sketches"), BY_DAY)
    events = Warehouse.of(spark, source).events
    sketches = backfill(
        table, events, build_staff_sketches, DayRange.of(first_day, last_day)
    )
    estimates_by_grain = {
        "location_day": sketches.withColumn(
            "staff_estimate", hll_sketch_estimate("sketch")
        ),
        "location": estimate_distinct_staff(sketches, "location_key"),
        "day": estimate_distinct_staff(sketches, DATE_KEY),
        "total": estimate_distinct_staff(sketches),
    }
    estimates = union_all(
        df.withColumn("grain", lit(grain)) for grain, df in estimates_by_grain.items()
    )
    return estimates.select("grain", "location_key", DATE_KEY, "staff_estimate")


def approx_stay_quantiles(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Estimate median and tail stay durations per role, to help tune the minimum visit duration."""
    quantiles = percentile_approx(
        "in_room_duration", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    stays = Warehouse.of(spark, source).events.filter(is_stay())
    return stays.groupBy("service_level_key").agg(
        count("*").alias("stay_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_busy_locations(
    spark: SparkSession, source: WarehouseSource, *, share: float = 0.01
) -> DataFrame:
    """Find locations that produce at least ``share`` of a day's events, such as a noisy station.

    Partial aggregation leaves one row per day and location in each task, so exact counts are cheap.
    """
    events = Warehouse.of(spark, source).events.filter(
        all_not_null(DATE_KEY, "location_key")
    )
    counts = events.groupBy(DATE_KEY, "location_key").agg(
        count("*").alias("event_estimate")
    )
    counts = with_group_aggregates(
        counts, [DATE_KEY], F.sum("event_estimate").alias("day_rows")
    )
    heavy_hitters = counts.filter(col("event_estimate") / col("day_rows") >= share)
    return heavy_hitters.select(DATE_KEY, "location_key", "day_rows", "event_estimate")
