"""Coverage metrics for all active beds, including the unvisited beds that the reports omit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    map_from_entries,
    struct,
    unix_date,
)

from wardlens.functions.clock import SECONDS_PER_HOUR, parse_date_key
from wardlens.functions.predicates import is_known_key
from wardlens.functions.records import coalesce_zero
from wardlens.operators.hot_groups import HotGroups, per_group
from wardlens.operators.spans import with_reach
from wardlens.operators.visits import (
    STANDARD_RULE,
    merge_visits,
    build_qualifying_visits,
    select_stays,
)
from wardlens.plans.reports.history import aggregate_bed_hours
from wardlens.plans.reports.layout import HOUR_OF_DAY
from wardlens.plans.scope.beds import (
    FACILITY_BED_KEYS,
    UNIT_KEYS,
    UNIT_BED_KEYS,
    get_bed_periods,
)
from wardlens.plans.scope.days import explode_by_day, get_report_days
from wardlens.plans.scope.matching import AllFacilityBeds
from wardlens.plans.scope.roster import NURSING_LEVELS
from wardlens.session import run_concurrently
from wardlens.sources.schemas import DATE_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse

HOURS = [f"{hour:02d}" for hour in range(24)]

_BED_DAY_KEYS = [DATE_KEY, *FACILITY_BED_KEYS]
_LOCATION_DAY_KEYS = ["location_key", DATE_KEY]


def bed_hour_grid(
    spark: SparkSession, source: WarehouseSource, *, levels: str | None = NURSING_LEVELS
) -> DataFrame:
    """Pivot the hourly report to one row per day, unit and bed, with 24 zero-filled hour columns."""
    beds, bed_hours = _active_beds_and_hourly_report(
        Warehouse.of(spark, source), [*UNIT_BED_KEYS, "room_bed"], levels
    )
    counts_by_hour = map_from_entries(collect_list(struct(HOUR_OF_DAY, "num_of_staff")))
    hour_exprs = (f"coalesce(counts['{hour}'], 0) AS h{hour}" for hour in HOURS)
    beds = beds.groupBy(DATE_KEY, *UNIT_BED_KEYS).agg(
        F.max("room_bed").alias("room_bed")
    )
    visited_beds = bed_hours.groupBy(*_BED_DAY_KEYS).agg(counts_by_hour.alias("counts"))
    return beds.join(visited_beds, _BED_DAY_KEYS, "left").selectExpr(
        *beds.columns, *hour_exprs
    )


def rounding_coverage(
    spark: SparkSession, source: WarehouseSource, *, levels: str | None = NURSING_LEVELS
) -> DataFrame:
    """Compute the fraction of bed-hours in which a nursing visit started, per unit and day."""
    beds, bed_hours = _active_beds_and_hourly_report(
        Warehouse.of(spark, source), UNIT_BED_KEYS, levels
    )
    visited_beds = bed_hours.groupBy(*_BED_DAY_KEYS).agg(
        count("*").alias("hours"), F.sum("num_of_staff").alias("starts")
    )
    return (
        beds.join(visited_beds, _BED_DAY_KEYS, "left")
        .groupBy(DATE_KEY, *UNIT_KEYS)
        .agg(
            count("*").alias("bed_count"),
            F.sum(coalesce_zero("hours")).alias("covered_hours"),
            F.sum(coalesce_zero("starts")).alias("visit_starts"),
        )
        .withColumn("coverage", col("covered_hours") / (len(HOURS) * col("bed_count")))
    )


def visit_trend(
    spark: SparkSession, source: WarehouseSource, *, levels: str | None = NURSING_LEVELS
) -> DataFrame:
    """Compute daily visits per bed by unit, with the 7-day rolling rate and the rate a week earlier."""
    unit_window = Window.partitionBy(*UNIT_KEYS).orderBy("day")
    rolling_7d_window = unit_window.rangeBetween(-6, 0)
    lag_7d_window = unit_window.rangeBetween(-7, -7)
    visits_per_bed = col("visit_starts") / col("bed_count")
    return (
        rounding_coverage(spark, source, levels=levels)
        .withColumn("day", unix_date(parse_date_key(col(DATE_KEY))))
        .select(
            DATE_KEY,
            *UNIT_KEYS,
            visits_per_bed.alias("per_bed"),
            (
                F.sum("visit_starts").over(rolling_7d_window)
                / F.sum("bed_count").over(rolling_7d_window)
            ).alias("per_bed_7d"),
            F.max(visits_per_bed).over(lag_7d_window).alias("week_before"),
        )
    )


def unvisited_beds(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Find runs of consecutive report days on which an active bed had no qualifying visit by any staff."""
    warehouse = Warehouse.of(spark, source)
    unvisited_bed_days = _active_beds(warehouse, FACILITY_BED_KEYS).join(
        build_qualifying_visits(warehouse.events)
        .select(*_LOCATION_DAY_KEYS)
        .distinct(),
        _LOCATION_DAY_KEYS,
        "left_anti",
    )
    # Gaps and islands: day minus row number is constant within a run of consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(*FACILITY_BED_KEYS).orderBy("day")
    )
    return (
        unvisited_bed_days.withColumn("day", parse_date_key(col(DATE_KEY)))
        .withColumn("run", unix_date("day") - row_number)
        .groupBy(*FACILITY_BED_KEYS, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("day_count"),
        )
        .drop("run")
    )


def rounding_gaps(
    spark: SparkSession, source: WarehouseSource, *, longer_than: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps of more than ``longer_than`` seconds between qualifying visits, per location and day."""

    def build_spans_with_previous_end(
        stays: DataFrame, hot: HotGroups | None
    ) -> DataFrame:
        visits = merge_visits(stays, hot=hot).filter(
            STANDARD_RULE.qualifies() & is_known_key("start_key")
        )
        # Time keys decrease over time, so negate them to get ascending intervals.
        spans = visits.select(
            *_LOCATION_DAY_KEYS,
            (-col("start_key")).alias("start"),
            (-col("end_key")).alias("end"),
        )
        return with_reach(spans, _LOCATION_DAY_KEYS, hot).rows()

    return (
        per_group(
            select_stays(Warehouse.of(spark, source).events),
            _LOCATION_DAY_KEYS,
            build_spans_with_previous_end,
        )
        .select(
            DATE_KEY,
            "location_key",
            (-col("reach")).alias("from_key"),
            (-col("start")).alias("to_key"),
            (col("start") - col("reach")).alias("gap_seconds"),
        )
        .filter(col("gap_seconds") > longer_than)
    )


def _active_beds(warehouse: Warehouse, keys: list[str]) -> DataFrame:
    periods, days = run_concurrently(
        warehouse.spark,
        lambda: get_bed_periods(warehouse, keys),
        lambda: get_report_days(warehouse.events),
    )
    return explode_by_day(periods, days)


def _active_beds_and_hourly_report(
    warehouse: Warehouse, keys: list[str], levels: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the active beds per report day and the hourly report for each facility's beds."""

    def build_hourly_report() -> DataFrame:
        visits = AllFacilityBeds.of(warehouse, levels).visits(
            select_stays(warehouse.events), STANDARD_RULE
        )
        return aggregate_bed_hours(visits, warehouse.table("dim_time"))

    return run_concurrently(
        warehouse.spark, lambda: _active_beds(warehouse, keys), build_hourly_report
    )
