"""Event timelines and activity paths per summary, and locations with repeated attributed stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from wardlens.functions.clock import to_epoch_seconds
from wardlens.functions.predicates import all_not_null, is_attributed
from wardlens.functions.text import lower_trim
from wardlens.operators.joins import join_on
from wardlens.operators.ordered import OrderedGroups, Lag
from wardlens.sources.schemas import FACT_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse

UNKNOWN_ACTIVITY = "unknown"
PATH_SEPARATOR = " > "


def get_activities(warehouse: Warehouse) -> DataFrame:
    """Return each ``detail_desc_key`` with its trimmed, lowercased description as ``activity``."""
    descriptions = warehouse.table("dim_detail_desc")
    activity = lower_trim(col("activity_type_desc")).alias("activity")
    return descriptions.select("detail_desc_key", activity)


def event_timeline(
    spark: SparkSession, source: WarehouseSource, *, distinct: bool = False
) -> DataFrame:
    """Return the ordered events of each summary that has an attributed stay.

    Each event appears once per attributed stay in its summary, or only once with ``distinct``.
    Rows are exploded after the sort, so the duplicates are never shuffled.
    """
    warehouse = Warehouse.of(spark, source)
    events = warehouse.events.filter(all_not_null("summary_id"))
    repeat_count = lit(1) if distinct else count("*").cast("int")
    summaries = (
        events.filter(is_attributed())
        .groupBy("summary_id")
        .agg(repeat_count.alias("repeats"))
    )
    enriched_events = events.join(warehouse.table("dim_detail_desc"), "detail_desc_key")
    return (
        join_on(enriched_events, summaries, ["summary_id"])
        .orderBy("summary_id", "event_time")
        .withColumn("copy", explode(array_repeat(lit(True), col("repeats"))))
        .select(
            "summary_id",
            "event_time",
            "location_key",
            "in_room_duration",
            "activity_type_desc",
            "staff_key",
            "service_level_key",
        )
    )


def repeat_locations(
    spark: SparkSession, source: WarehouseSource, *, more_than: int = 1
) -> DataFrame:
    """Find locations with more than ``more_than`` attributed stays in summaries, across all days."""
    return (
        Warehouse.of(spark, source)
        .events.filter(is_attributed())
        .groupBy("location_key")
        .agg(count("summary_id").alias("stay_count"))
        .filter(col("stay_count") > more_than)
    )


def summary_paths(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute the summary count and total duration for each distinct sequence of activities.

    Consecutive duplicate activities collapse into one step. A very large summary is assembled from
    the partial paths of its slices, so the task that merges them holds no more than its output row.
    """
    warehouse = Warehouse.of(spark, source)
    events = warehouse.events.filter(all_not_null("summary_id", "event_time"))
    steps = events.join(get_activities(warehouse), "detail_desc_key", "left").select(
        "summary_id",
        "event_time",
        FACT_KEY,
        coalesce("activity", lit(UNKNOWN_ACTIVITY)).alias("step"),
    )
    step_if_changed = nullif("step", "previous_step")

    def build_path_aggregates(
        order_by: list[Column | str], step: Column, start_column: str, end_column: str
    ) -> list[Column]:
        path = _concat_ordered_path(order_by, step).alias("path")
        return [
            path,
            F.min(start_column).alias("first"),
            F.max(end_column).alias("last"),
        ]

    summaries = (
        OrderedGroups.of(steps, ["summary_id"], ["event_time", FACT_KEY])
        .scan(previous_step=Lag(col("step")))
        .reduce(
            build_path_aggregates(
                ["event_time", FACT_KEY], step_if_changed, "event_time", "event_time"
            ),
            lambda slice_key: build_path_aggregates(
                [slice_key], col("path"), "first", "last"
            ),
        )
    )
    duration_seconds = to_epoch_seconds(col("last")) - to_epoch_seconds(col("first"))
    return summaries.groupBy("path").agg(
        count("*").alias("summary_count"),
        F.sum(duration_seconds).alias("total_seconds"),
    )


def _concat_ordered_path(order_by: list[Column | str], step: Column) -> Column:
    """Aggregate the non-null steps into an ordered path string, or null if there are none."""
    steps = collect_list(when(step.isNotNull(), struct(*order_by, step.alias("step"))))
    return when(size(steps) > 0, array_join(sort_array(steps)["step"], PATH_SEPARATOR))
