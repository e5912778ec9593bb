"""Contact tracing from isolation rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlens.functions.clock import from_epoch_seconds, to_epoch_seconds
from wardlens.functions.predicates import all_not_null, is_known_key
from wardlens.functions.text import lower_trim, text
from wardlens.operators.graphs.spread import earliest_arrivals
from wardlens.plans.events.summaries import get_activities
from wardlens.plans.network.contacts import encounters
from wardlens.sources.folders import materialize
from wardlens.sources.warehouse import WarehouseSource, Warehouse


def exposure_trace(
    spark: SparkSession, source: WarehouseSource, *, activity: str = "Isolation Entry"
) -> DataFrame:
    """Return the earliest possible exposure per staff member, traced from ``activity`` events.

    Exposure propagates whenever two people are at the same bed in the same second, over any number
    of hops, and never expires. ``is_source`` flags staff first exposed by their own event.
    """
    warehouse = Warehouse.of(spark, source)
    exposure_activities = get_activities(warehouse).filter(
        col("activity") == lower_trim(text(activity))
    )
    seeds = materialize(
        warehouse.events.filter(is_known_key("staff_key") & all_not_null("event_time"))
        .join(exposure_activities, "detail_desc_key", "left_semi")
        .groupBy(col("staff_key").alias("node"))
        .agg(to_epoch_seconds(F.min("event_time")).alias("reached"))
    )
    exposures = earliest_arrivals(encounters(warehouse), seeds)
    return exposures.join(
        seeds.withColumnRenamed("reached", "own"), "node", "left"
    ).select(
        col("node").alias("staff_key"),
        from_epoch_seconds(col("reached")).alias("exposed_at"),
        col("reached").eqNullSafe(col("own")).alias("is_source"),
    )
