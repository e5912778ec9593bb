"""Sensitivity of reported visits to thresholds and duplicate matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from wardlens.functions.predicates import is_complete
from wardlens.functions.records import explode_structs, make_struct
from wardlens.operators.visits import (
    STANDARD_RULE,
    VisitRule,
    order_stays,
    select_stays,
)
from wardlens.plans.scope.matching import (
    ANY_STAY,
    AllFacilityBeds,
    estimate_matched_hot_groups,
)
from wardlens.plans.scope.roster import NURSING_LEVELS
from wardlens.sources.schemas import DATE_KEY, FACT_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse


def double_match_impact(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    levels: str | None = NURSING_LEVELS,
    rule: VisitRule = STANDARD_RULE,
) -> DataFrame:
    """Compare reported visit totals with totals from deduplicated stays, per facility and day.

    Duplicates sort next to each other and have identical times, so they never change visit
    boundaries. One merge therefore yields both totals: ``single`` excludes the duplicates' seconds.
    """
    warehouse = Warehouse.of(spark, source)
    facility_beds = AllFacilityBeds.of(warehouse, levels)
    stays = select_stays(warehouse.events, rule)
    is_duplicate = col("previous_key") == col(FACT_KEY)
    visits = (
        order_stays(
            facility_beds.match(stays),
            ["facility_key"],
            estimate_matched_hot_groups(stays, facility_beds.beds),
        )
        .scan(first_row=rule.first_row())
        .aggregate(
            ["first_row"],
            F.sum("in_room_duration").alias("reported"),
            F.sum(when(is_duplicate, None).otherwise(col("in_room_duration"))).alias(
                "single"
            ),
        )
    )
    aggregates = []
    for variant in ("reported", "single"):
        aggregates += _build_total_aggregates(
            rule.qualifies(variant), variant, f"{variant}_visits", f"{variant}_seconds"
        )
    return visits.groupBy("facility_key", DATE_KEY).agg(*aggregates)


def threshold_sweep(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    gaps: Sequence[int] = (10, 20),
    min_durations: Sequence[int] = (1, 30, 120),
    levels: str | None = NURSING_LEVELS,
) -> DataFrame:
    """Return visit totals per facility, gap and minimum duration, with and without incomplete events.

    Stays are matched once and sorted once per completeness rule; all gaps share that sort.
    """
    warehouse = Warehouse.of(spark, source)
    facility_beds = AllFacilityBeds.of(warehouse, levels)
    stays = select_stays(warehouse.events, ANY_STAY)
    complete_only_flags = when(is_complete(), lit([False, True])).otherwise(
        lit([False])
    )
    matched = facility_beds.match(stays).withColumn(
        "complete_only", explode(complete_only_flags)
    )

    first_row_columns = {gap: f"first_row_{index}" for index, gap in enumerate(gaps)}
    per_gap = explode_structs(
        *(
            make_struct(gap=gap, first_row=col(name))
            for gap, name in first_row_columns.items()
        )
    )
    visits = (
        order_stays(
            matched,
            ["facility_key", "complete_only"],
            estimate_matched_hot_groups(stays, facility_beds.beds),
        )
        .scan(
            **{
                name: VisitRule(gap).first_row()
                for gap, name in first_row_columns.items()
            }
        )
        .transform(lambda df: df.select("*", per_gap))
        .aggregate(["gap", "first_row"], F.sum("in_room_duration").alias("duration"))
    )

    def build_rule_totals(rule: VisitRule) -> Column:
        matches_rule = (col("gap") == rule.gap) & (
            col("complete_only") == rule.complete_only
        )
        return struct(
            lit(rule.gap).alias("gap"),
            lit(rule.min_duration).alias("min_duration"),
            lit(rule.complete_only).alias("complete_only"),
            *_build_total_aggregates(
                matches_rule & rule.qualifies(),
                "duration",
                "visit_count",
                "total_seconds",
            ),
        )

    rule_totals = [
        build_rule_totals(VisitRule(gap, min_duration, complete_only))
        for gap in gaps
        for min_duration in min_durations
        for complete_only in (True, False)
    ]
    totals = visits.groupBy("facility_key").agg(array(*rule_totals).alias("settings"))
    return totals.select("facility_key", inline("settings"))


def _build_total_aggregates(
    condition: Column, duration_column: str, count_alias: str, seconds_alias: str
) -> list[Column]:
    return [
        count_if(condition).alias(count_alias),
        F.sum(when(condition, col(duration_column)).otherwise(0)).alias(seconds_alias),
    ]
