"""Forecast hourly stays and cluster locations by their hour-of-day activity profiles."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    sequence,
    sqrt,
    transform,
    when,
    zip_with,
)

from wardlens.functions.clock import (
    SECONDS_PER_HOUR,
    TimestampLike,
    add_seconds,
    hour_start,
    is_weekend,
    timestamp_literal,
)
from wardlens.functions.predicates import all_not_null
from wardlens.functions.records import coalesce_zero
from wardlens.operators.hot_groups import per_group
from wardlens.plans.models.training import DEFAULT_CUTOFF, select_timestamped_stays
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize
from wardlens.sources.schemas import FACT_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse

HOURS = range(24)

# Prior weight, in stays, for shrinking each location's profile toward the global profile.
PRIOR_STAYS = 24

# Weight given to each adjacent hour when smoothing spikes in a profile.
SMOOTHING = 0.15

# K-means can converge to a poor local optimum, so keep the best of this many initializations.
KMEANS_STARTS = 3

_LOCATION_HOUR_KEYS = ["location_key", "hour_start"]


def forecast_hourly_stays(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    hours: int = 96,
) -> DataFrame:
    """Return forecast and actual stays per location for each of the ``hours`` starting at ``cutoff``.

    The forecast is the product of the location's daily stays, its hour-of-day share and a weekday
    or weekend factor. All three are estimated from data before ``cutoff``, which must be midnight.
    """
    cutoff_time = datetime.fromisoformat(str(cutoff))
    if cutoff_time.time() != time.min:
        raise ValueError(f"cutoff must be a midnight, not {cutoff}")
    hourly_counts = materialize(_count_hourly_stays(Warehouse.of(spark, source).events))
    is_before_cutoff = col("hour_start") < timestamp_literal(cutoff_time)
    on_weekend = is_weekend(col("hour_start"))
    train_df = hourly_counts.filter(is_before_cutoff)

    global_profile, weekend_share, first_day = train_df.agg(
        _hourly_profile_agg(),
        F.sum(when(on_weekend, col("stays")).otherwise(0)) / F.sum("stays"),
        F.min("hour_start").cast("date"),
    ).first()
    weekday_share, weekend_day_share = _weekday_weekend_shares(
        first_day or cutoff_time.date(), cutoff_time.date(), weekend_share
    )
    day_share = when(on_weekend, weekend_day_share).otherwise(weekday_share)
    return (
        _build_location_profiles(train_df)
        .withColumn("ahead", explode(sequence(lit(0), lit(hours - 1), lit(1))))
        .withColumn(
            "hour_start",
            add_seconds(
                timestamp_literal(cutoff_time), col("ahead") * SECONDS_PER_HOUR
            ),
        )
        .withColumn(
            "forecast",
            col("stay_count") * day_share * _expected_hour_share(global_profile),
        )
        .join(hourly_counts.filter(~is_before_cutoff), _LOCATION_HOUR_KEYS, "left")
        .select(
            *_LOCATION_HOUR_KEYS, coalesce_zero("stays").alias("actual"), "forecast"
        )
    )


def cluster_location_profiles(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    clusters: int = 4,
    min_stays: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Cluster locations with at least ``min_stays`` using k-means on their 24 hourly shares.

    ``distance`` is the Euclidean distance from a location's profile to its cluster centroid.
    """
    profiles = materialize(
        _build_location_profiles(
            _count_hourly_stays(Warehouse.of(spark, source).events)
        )
        .filter(col("stay_count") >= min_stays)
        .withColumn(
            "shares", transform("rhythm", lambda stays: stays / col("stay_count"))
        )
        .drop("rhythm")
    )
    clustered_df = _with_clusters(profiles, clusters, seed)
    centroid = array(*(expr(f"avg(shares[{hour}])") for hour in HOURS)).alias("mean")
    # Safe to broadcast: one row per cluster, regardless of the number of locations.
    centroids = broadcast(clustered_df.groupBy("cluster_id").agg(centroid))
    squared_diffs = zip_with(
        "shares", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered_df.join(centroids, "cluster_id").select(
        "location_key", "stay_count", "cluster_id", distance.alias("distance")
    )


def _count_hourly_stays(events: DataFrame) -> DataFrame:
    """Count distinct ``stays`` per location and clock hour."""
    stays = select_timestamped_stays(events).filter(all_not_null("location_key"))
    stays = stays.select("location_key", hour_start(col("event_time")), FACT_KEY)

    def count_distinct_stays(df: DataFrame, _: object) -> DataFrame:
        return df.groupBy(*_LOCATION_HOUR_KEYS).agg(
            count_distinct(FACT_KEY).alias("stays")
        )

    return per_group(
        stays.toDF(*_LOCATION_HOUR_KEYS, FACT_KEY),
        _LOCATION_HOUR_KEYS,
        count_distinct_stays,
    )


def _hourly_profile_agg() -> Column:
    """Return an aggregate that sums :func:`_count_hourly_stays` output into a 24-element array."""
    hourly_sums = (
        expr(f"coalesce(sum(stays) FILTER (WHERE hour(hour_start) = {h}), 0)")
        for h in HOURS
    )
    return array(*hourly_sums).alias("rhythm")


def _build_location_profiles(hourly_counts: DataFrame) -> DataFrame:
    return hourly_counts.groupBy("location_key").agg(
        F.sum("stays").alias("stay_count"), _hourly_profile_agg()
    )


def _expected_hour_share(global_profile: list[int]) -> Column:
    """Return the expected share of a location's daily stays for the hour of ``hour_start``."""
    hour = F.hour("hour_start")
    prev_count, current_count, next_count = (
        get("rhythm", (hour + offset) % 24) for offset in (23, 0, 1)
    )
    smoothed_count = (
        SMOOTHING * (prev_count + next_count) + (1 - 2 * SMOOTHING) * current_count
    )
    prior_share = get(
        lit([stays / max(sum(global_profile), 1) for stays in global_profile]), hour
    )
    return (smoothed_count + PRIOR_STAYS * prior_share) / (
        col("stay_count") + PRIOR_STAYS
    )


def _weekday_weekend_shares(
    start: date, end: date, weekend_share: float
) -> tuple[float, float]:
    """Return the average share of all historical stays per weekday and per weekend day."""
    total_days = (end - start).days
    weekend_days = sum(
        (start + timedelta(days=n)).weekday() >= 5 for n in range(total_days)
    )
    if weekend_days in (0, total_days):
        return 1 / max(total_days, 1), 1 / max(total_days, 1)
    return (1 - weekend_share) / (
        total_days - weekend_days
    ), weekend_share / weekend_days


def _with_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if num_clusters == 1 or profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("shares")))
    estimators = (
        KMeans(k=num_clusters, seed=seed + seed_offset, predictionCol="cluster_id")
        for seed_offset in range(KMEANS_STARTS)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
