"""The visit table and stay-to-visit lineage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardlens.operators.ordered import RunningMax, RunningSum
from wardlens.operators.visits import (
    STANDARD_RULE,
    VISIT_GROUP_KEYS,
    VisitRule,
    merge_visits,
    order_stays,
    select_stays,
)
from wardlens.plans.backfill import DayRange, backfill
from wardlens.sources.folders import output_folder
from wardlens.sources.schemas import FACT_KEY
from wardlens.sources.tables import BY_DAY, StoredTable
from wardlens.sources.warehouse import WarehouseSource, Warehouse


def to_visit_rows(visits: DataFrame, rule: VisitRule = STANDARD_RULE) -> DataFrame:
    """Project merged visits to the visit table schema."""
    return visits.select(
        *VISIT_GROUP_KEYS,
        "service_level_key",
        "first_row",
        "last_row",
        "start_key",
        "end_key",
        "duration",
        rule.qualifies().alias("qualifies"),
    )


def merge_stays(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    gap: int = STANDARD_RULE.gap,
    min_duration: int = STANDARD_RULE.min_duration,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge all complete stays into visits and write them partitioned by day.

    Visits shorter than ``min_duration`` are kept and flagged, so total stay duration is preserved.
    A rerun overwrites the partitions in its date range.
    """
    rule = VisitRule(gap, min_duration)

    def build_visits(events: DataFrame) -> DataFrame:
        return to_visit_rows(merge_visits(select_stays(events, rule), rule), rule)

    table = StoredTable(spark, output_folder(spark, output, "visits"), BY_DAY)
    events = Warehouse.of(spark, source).events
    return backfill(table, events, build_visits, DayRange.of(first_day, last_day), rule)


def visit_membership(
    spark: SparkSession, source: WarehouseSource, *, rule: VisitRule = STANDARD_RULE
) -> DataFrame:
    """Return each stay with its visit, the preceding gap and the visit's running duration.

    Use this to trace a reported metric to its stays. ``gap_seconds`` is negative when stays overlap.
    """
    stays = order_stays(select_stays(Warehouse.of(spark, source).events, rule))
    stays = stays.scan(through=RunningSum(col("in_room_duration")))
    # Durations are positive, so a running max forward-fills the total at the start of each visit.
    total_before_stay = col("through") - col("in_room_duration")
    total_before_visit = RunningMax(
        when(rule.continues(), None).otherwise(total_before_stay)
    )
    return (
        stays.scan(first_row=rule.first_row(), before_visit=total_before_visit)
        .rows()
        .select(
            *VISIT_GROUP_KEYS,
            "stay_row",
            FACT_KEY,
            "first_row",
            (col("previous_end_key") - col("start_key")).alias("gap_seconds"),
            (col("through") - col("before_visit")).alias("running_duration"),
        )
    )
