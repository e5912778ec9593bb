"""Bedside time by unit, bed and staff member. All jobs count qualifying visits by any staff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    size,
    sort_array,
    when,
)

from wardlens.functions.labels import person_label
from wardlens.functions.predicates import all_not_null, is_known_key
from wardlens.functions.records import explode_structs, make_struct
from wardlens.functions.text import lower_trim
from wardlens.operators.joins import union_all
from wardlens.operators.periods import (
    PERIOD_COLUMNS,
    intersect_periods,
    join_as_of,
    merge_periods,
)
from wardlens.operators.visits import VISIT_GROUP_KEYS, build_qualifying_visits
from wardlens.plans.scope.beds import (
    FACILITY_BED_KEYS,
    UNIT_KEYS,
    UNIT_BED_KEYS,
    get_bed_versions,
)
from wardlens.plans.scope.days import get_versions, with_as_of_time
from wardlens.sources.schemas import DATE_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse

_TOTAL_COLUMNS = ("visit_count", "total_seconds")


def care_time_rollup(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Aggregate visits, bedside time and distinct staff per unit-day, unit, facility and overall.

    A bed can belong to several units, so ``ROLLUP`` would double-count its visits in the subtotals.
    Instead, bed membership periods are merged separately for each grain.
    """
    warehouse = Warehouse.of(spark, source)
    facility = col("facility_key")
    unit = col("unit_name")
    grains = explode_structs(
        make_struct(grain="day", facility_key=facility, unit_name=unit),
        make_struct(grain="unit", facility_key=facility, unit_name=unit),
        make_struct(grain="facility", facility_key=facility, unit_name=None),
        make_struct(grain="total", facility_key=None, unit_name=None),
    )
    memberships = get_bed_versions(warehouse).select(
        "location_key", *PERIOD_COLUMNS, grains
    )
    memberships = merge_periods(memberships, ["grain", *UNIT_BED_KEYS])
    date_key = when(col("grain") == "day", col(DATE_KEY)).alias(DATE_KEY)
    return (
        join_as_of(
            with_as_of_time(_visit_totals(warehouse.events)),
            memberships,
            ["location_key"],
        )
        .groupBy("grain", *UNIT_KEYS, date_key)
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            count_distinct(when(is_known_key("staff_key"), col("staff_key"))).alias(
                "staff_count"
            ),
        )
    )


def busiest_beds(
    spark: SparkSession, source: WarehouseSource, *, top: int = 10
) -> DataFrame:
    """Return the ``top`` beds by staff time for each facility and day.

    Each task emits only its local ``top`` beds, which avoids a full sort of a large facility.
    """
    warehouse = Warehouse.of(spark, source)
    totals = (
        build_qualifying_visits(warehouse.events)
        .groupBy(DATE_KEY, "location_key")
        .agg(*_total_aggregates())
    )
    periods = merge_periods(get_bed_versions(warehouse), FACILITY_BED_KEYS)
    bed_totals = join_as_of(with_as_of_time(totals), periods, ["location_key"])
    rank_window = Window.partitionBy(DATE_KEY, "facility_key").orderBy(
        desc("total_seconds"), "location_key"
    )
    return (
        bed_totals.withColumn("bed_rank", row_number().over(rank_window))
        .filter(col("bed_rank") <= top)
        .select(DATE_KEY, "facility_key", "bed_rank", "location_key", *_TOTAL_COLUMNS)
    )


def staff_workload(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Aggregate daily visits, locations and time per staff member, with name and roles as of that day."""
    warehouse = Warehouse.of(spark, source)
    metric_columns = ["visit_count", "location_count", "total_seconds"]
    daily_totals = (
        _visit_totals(warehouse.events.filter(is_known_key("staff_key")))
        .withColumn("location_count", lit(1))
        .groupBy(DATE_KEY, "staff_key")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    daily_totals = with_as_of_time(daily_totals).filter(all_not_null("as_of"))
    roles = sort_array(collect_set("role"))
    return (
        join_as_of(
            daily_totals, _name_and_role_periods(warehouse), ["staff_key"], how="left"
        )
        .groupBy(DATE_KEY, "staff_key", *metric_columns)
        .agg(
            F.max("staff_name").alias("staff_name"),
            when(size(roles) > 0, array_join(roles, ",")).alias("roles"),
        )
        .select(DATE_KEY, "staff_key", "staff_name", "roles", *metric_columns)
    )


def _total_aggregates() -> tuple[Column, Column]:
    return count("*").alias("visit_count"), F.sum("duration").alias("total_seconds")


def _visit_totals(events: DataFrame) -> DataFrame:
    """Aggregate qualifying visits per day, location and staff member, without an extra shuffle."""
    return (
        build_qualifying_visits(events)
        .groupBy(*VISIT_GROUP_KEYS)
        .agg(*_total_aggregates())
    )


def _name_and_role_periods(warehouse: Warehouse) -> DataFrame:
    """Return one row per validity period of a staff member's ``staff_name`` or ``role``."""
    names = get_versions(warehouse, "dim_staff").select(
        "staff_key", person_label().alias("staff_name"), *PERIOD_COLUMNS
    )
    roles = get_versions(warehouse, "dim_service_level").filter(
        is_known_key("service_level_key")
    )
    roles = roles.select(
        "service_level_key",
        lower_trim(col("service_level_name")).alias("role"),
        *PERIOD_COLUMNS,
    )
    staff_roles = get_versions(warehouse, "dim_staff_service_level")
    staff_roles = intersect_periods(staff_roles, roles, "service_level_key").select(
        "staff_key", "role", *PERIOD_COLUMNS
    )
    return union_all([names, staff_roles])
