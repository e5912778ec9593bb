"""Backfills of the hourly and visit detail reports for every day, facility and unit.

Visits are merged once per facility and bed, then joined to each unit the bed belongs to.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlens.operators.hot_groups import HotGroups
from wardlens.operators.periods import join_as_of
from wardlens.operators.visits import (
    STANDARD_RULE,
    VISIT_GROUP_KEYS,
    VisitRule,
    select_stays,
)
from wardlens.plans.backfill import DayRange, backfill
from wardlens.plans.reports.layout import (
    HOUR_OF_DAY,
    count_distinct_starts,
    with_start_hour,
    with_visit_times,
)
from wardlens.plans.scope.beds import FACILITY_BED_KEYS, UNIT_BED_KEYS, get_bed_periods
from wardlens.plans.scope.days import get_date_keys, with_as_of_time
from wardlens.plans.scope.matching import AllFacilityBeds
from wardlens.plans.scope.roster import NURSING_LEVELS
from wardlens.session import run_concurrently
from wardlens.sources.folders import output_folder, materialization_scope
from wardlens.sources.schemas import DATE_KEY
from wardlens.sources.tables import BY_DAY, StoredTable
from wardlens.sources.text_export import TextExport
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# Batch size that balances job planning overhead against the work lost when a run is interrupted.
DAYS_PER_STEP = 7


def get_beds_and_unit_periods(
    warehouse: Warehouse, levels: str | None, named: bool = False
) -> tuple[AllFacilityBeds, DataFrame]:
    """Return the lookup for matching stays, and the validity periods of bed-to-unit assignments."""
    return run_concurrently(
        warehouse.spark,
        lambda: AllFacilityBeds.of(warehouse, levels, named),
        lambda: get_bed_periods(warehouse, UNIT_BED_KEYS),
    )


def aggregate_bed_hours(visits: DataFrame, clock: DataFrame) -> DataFrame:
    """Count distinct visit start seconds per day, facility, bed and hour."""
    return (
        with_start_hour(visits, clock)
        .groupBy(DATE_KEY, *FACILITY_BED_KEYS, HOUR_OF_DAY)
        .agg(F.max("room_bed").alias("room_bed"), count_distinct_starts())
    )


def expand_by_unit(df: DataFrame, units: DataFrame, *columns: str) -> DataFrame:
    """Join each row to every unit that its bed belonged to in that facility on that day."""
    joined = join_as_of(with_as_of_time(df), units, FACILITY_BED_KEYS)
    return joined.select(DATE_KEY, *UNIT_BED_KEYS, *columns)


def build_unit_hourly_report(
    visits: DataFrame, clock: DataFrame, units: DataFrame
) -> DataFrame:
    """Build the per-unit hourly report rows for publishing."""
    return expand_by_unit(
        aggregate_bed_hours(visits, clock),
        units,
        HOUR_OF_DAY,
        "room_bed",
        "num_of_staff",
    )


def build_unit_visit_list(
    visits: DataFrame, clock: DataFrame, units: DataFrame
) -> DataFrame:
    """Build the per-unit visit detail rows for export."""
    detail = with_visit_times(visits, clock)
    return expand_by_unit(
        detail, units, "room_bed", "start_time", "name", "time_in_room"
    )


def hourly_visits_history(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    levels: str | None = NURSING_LEVELS,
    rule: VisitRule = STANDARD_RULE,
    days_per_step: int = DAYS_PER_STEP,
    output: str | None = None,
) -> DataFrame:
    """Publish the hourly report of every unit for one day, a date range or all days.

    The table at ``output`` is partitioned by day. A run overwrites only the partitions in its date
    range, and an interrupted run resumes with the unfinished days. Returns the published rows for
    the date range.
    """
    warehouse = Warehouse.of(spark, source)
    date_range = DayRange.of(first_day, last_day)
    table = StoredTable(spark, output_folder(spark, output, "hourly_visits"), BY_DAY)
    return _publish(
        table,
        build_unit_hourly_report,
        warehouse,
        date_range,
        days_per_step,
        levels,
        rule,
        named=False,
    )


def visit_detail_history(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    levels: str | None = NURSING_LEVELS,
    rule: VisitRule = STANDARD_RULE,
    days_per_step: int = DAYS_PER_STEP,
    output: str | None = None,
) -> DataFrame:
    """Export the visit detail report of every unit as CSV, partitioned by day and facility.

    Names and labels are resolved as of each day. Overwriting and resuming work as in
    :func:`hourly_visits_history`. CSV readers see only current rows: a facility that no longer has
    visits is left with a header-only file. Returns the rows read back from the export.
    """
    warehouse = Warehouse.of(spark, source)
    date_range = DayRange.of(first_day, last_day)
    table = TextExport(
        spark, output_folder(spark, output, "visit_detail"), "facility_key"
    )
    return _publish(
        table,
        build_unit_visit_list,
        warehouse,
        date_range,
        days_per_step,
        levels,
        rule,
        named=True,
    )


def _publish(
    table: StoredTable | TextExport,
    build_report: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    warehouse: Warehouse,
    date_range: DayRange,
    days_per_step: int,
    levels: str | None,
    rule: VisitRule,
    named: bool,
) -> DataFrame:
    """Backfill ``table``. Inputs shared by all batches are computed once, concurrently."""
    stays = select_stays(warehouse.events, rule).filter(
        col(DATE_KEY).between(*date_range)
    )
    with materialization_scope():
        (beds, units), hot_groups, date_keys = run_concurrently(
            warehouse.spark,
            lambda: get_beds_and_unit_periods(warehouse, levels, named),
            lambda: HotGroups.find(stays, VISIT_GROUP_KEYS),
            lambda: get_date_keys(stays),
        )
        hot_groups = hot_groups.among(beds.beds, ["location_key"])

        def transform_batch(matched: DataFrame) -> DataFrame:
            return build_report(
                beds.merge(matched, rule, hot_groups),
                warehouse.table("dim_time"),
                units,
            )

        settings = levels, rule
        return backfill(
            table,
            stays,
            transform_batch,
            date_range,
            settings,
            days_per_step,
            beds.match,
            date_keys,
        )
