"""Data quality funnel showing where recorded stays are filtered out of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wardlens.functions.predicates import all_not_null, is_complete, is_stay
from wardlens.functions.records import explode_structs, make_struct
from wardlens.operators.joins import union_all
from wardlens.operators.periods import join_as_of
from wardlens.operators.visits import VISIT_GROUP_KEYS
from wardlens.plans.scope.days import with_as_of_time
from wardlens.plans.scope.matching import AllFacilityBeds
from wardlens.plans.scope.roster import NURSING_LEVELS
from wardlens.sources.schemas import DATE_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# Filters a stay must pass to be included in the reports, in order.
FUNNEL_STEPS = ("recorded", "complete", "timed", "at_bed", "on_roster")


def stay_funnel(
    spark: SparkSession, source: WarehouseSource, *, levels: str | None = NURSING_LEVELS
) -> DataFrame:
    """Return the stay count and total seconds remaining after each report filter, per date key.

    A sharp drop at one step identifies the issue: incomplete events, missing time keys, or beds and
    staff missing from the dimensions. Each stay is counted once, even if it has multiple matches.
    """
    warehouse = Warehouse.of(spark, source)
    facility_beds = AllFacilityBeds.of(warehouse, levels)
    stays = warehouse.events.filter(is_stay())
    aggregates = count("*").alias("stays"), F.sum("in_room_duration").alias("seconds")

    is_complete_with_time = is_complete() & all_not_null("group_time_key")
    row_checks = explode_structs(
        make_struct(step="recorded", passes=True),
        make_struct(step="complete", passes=is_complete()),
        make_struct(step="timed", passes=is_complete_with_time),
    )
    row_check_totals = (
        stays.select("*", row_checks)
        .filter("passes")
        .groupBy(DATE_KEY, "step")
        .agg(*aggregates)
    )

    # Pre-aggregate before joining, since stays that share these four keys have the same matches.
    stay_groups = (
        stays.filter(is_complete_with_time)
        .groupBy(*VISIT_GROUP_KEYS, "service_level_key")
        .agg(*aggregates)
    )
    at_bed = join_as_of(
        with_as_of_time(stay_groups),
        facility_beds.beds,
        ["location_key"],
        how="left_semi",
    )
    on_roster = facility_beds.match(stay_groups).select(*stay_groups.columns).distinct()
    step_totals = union_all(
        [
            row_check_totals,
            at_bed.withColumn("step", lit("at_bed")),
            on_roster.withColumn("step", lit("on_roster")),
        ]
    )
    return step_totals.groupBy(DATE_KEY).agg(
        *(
            F.sum(when(col("step") == step, col(metric)).otherwise(0)).alias(
                f"{step}_{metric}"
            )
            for step in FUNNEL_STEPS
            for metric in ("stays", "seconds")
        )
    )
