"""Validation of each stay's role against the staff member's role assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from wardlens.functions.clock import day_start
from wardlens.functions.predicates import all_not_null, is_stay, is_known_key
from wardlens.operators.periods import join_as_of, merge_periods
from wardlens.plans.scope.days import get_versions
from wardlens.sources.warehouse import WarehouseSource, Warehouse

_STAFF_ROLE_KEYS = ["staff_key", "service_level_key"]


def role_mismatches(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return staff with stays recorded under a role they were not assigned at the time.

    Assignments change only at midnight, so stays are pre-aggregated per day, with those at exactly
    midnight in a separate group, and each group is checked once.
    """
    warehouse = Warehouse.of(spark, source)
    event_time = col("event_time")
    daily_stays = (
        warehouse.events.filter(is_stay() & all_not_null("event_time"))
        .filter(is_known_key("staff_key") & is_known_key("service_level_key"))
        .groupBy(
            *_STAFF_ROLE_KEYS,
            day_start(event_time),
            event_time == day_start(event_time),
        )
        .agg(
            count("*").alias("stays"),
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
        )
    )
    assignments = merge_periods(
        get_versions(warehouse, "dim_staff_service_level"), _STAFF_ROLE_KEYS
    )
    is_mismatch = isnull("is_held")
    return (
        join_as_of(
            daily_stays,
            assignments.withColumn("is_held", lit(True)),
            _STAFF_ROLE_KEYS,
            "first",
            "left",
        )
        .groupBy(*_STAFF_ROLE_KEYS)
        .agg(
            F.sum("stays").alias("stay_count"),
            F.sum(when(is_mismatch, col("stays"))).alias("mismatch_count"),
            F.min(when(is_mismatch, col("first"))).alias("first_at"),
            F.max(when(is_mismatch, col("last"))).alias("last_at"),
        )
        .filter(col("mismatch_count") > 0)
    )
