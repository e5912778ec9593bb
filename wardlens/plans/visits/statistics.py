"""Visit duration statistics and audit sampling."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, when, xxhash64

from wardlens.functions.predicates import is_known_key
from wardlens.operators.quantiles import histogram_percentiles
from wardlens.operators.visits import (
    STANDARD_RULE,
    VISIT_GROUP_KEYS,
    VisitRule,
    merge_visits,
    build_qualifying_visits,
    select_stays,
)
from wardlens.sources.warehouse import WarehouseSource, Warehouse


def visit_duration_stats(
    spark: SparkSession, source: WarehouseSource, *, rule: VisitRule = STANDARD_RULE
) -> DataFrame:
    """Summarize visit duration and stays per visit by location, with exact duration percentiles."""
    visits = merge_visits(select_stays(Warehouse.of(spark, source).events, rule), rule)
    histogram = visits.groupBy("location_key", "duration").agg(
        count("*").alias("visits"), F.sum("stay_count").alias("stays")
    )
    visit_count = F.sum("visits")
    aggregates = {
        "visit_count": visit_count,
        "qualifying_count": F.sum(when(rule.qualifies(), col("visits")).otherwise(0)),
        "mean_seconds": F.sum(col("duration") * col("visits")) / visit_count,
        "mean_stays": F.sum("stays") / visit_count,
    }
    percentiles = {"p50_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    return histogram_percentiles(
        histogram,
        ["location_key"],
        "duration",
        "visits",
        percentiles,
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        F.max("duration").alias("max_seconds"),
    ).select("location_key", *aggregates, *percentiles, "max_seconds")


def visit_audit_sample(
    spark: SparkSession, source: WarehouseSource, *, size: int = 5, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` qualifying visits per staff member for manual review.

    Visits are ranked by a hash of their key and the seed, so the sample is independent of row order
    and partitioning. Each task emits only the ``size`` lowest-hash visits per staff member.
    """
    events = Warehouse.of(spark, source).events.filter(is_known_key("staff_key"))
    visit_keys = [*VISIT_GROUP_KEYS, "first_row"]
    visits = build_qualifying_visits(events).select(
        *visit_keys, "start_key", "duration"
    )
    sample_window = Window.partitionBy("staff_key").orderBy(
        xxhash64(lit(seed), *visit_keys), *visit_keys
    )
    sampled_visits = visits.withColumn("lot", row_number().over(sample_window)).filter(
        col("lot") <= size
    )
    population_counts = visits.groupBy("staff_key").agg(count("*").alias("population"))
    return sampled_visits.join(population_counts, "staff_key").select(
        *visits.columns, "population"
    )
