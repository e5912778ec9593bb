"""Detect faulty badges whose readings distort the visit reports."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    when,
)

from wardlens.functions.clock import parse_date_key
from wardlens.functions.predicates import is_known_key
from wardlens.functions.records import make_struct
from wardlens.operators.ordered import Lag
from wardlens.operators.visits import VisitRule, order_stays, select_stays
from wardlens.sources.folders import materialize
from wardlens.sources.schemas import DATE_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# Floor on the log-scale standard deviation, so small differences in low-variance data are not outliers.
MIN_LOG_SPREAD = 0.5

_ALL_READINGS_RULE = VisitRule(complete_only=False, same_role=False)
_TYPICAL, _HIGH = 0.5, 0.9


def compute_daily_badge_stats(events: DataFrame) -> DataFrame:
    """Compute stay count, longest chain, longest stay and duplicate count per person and day."""
    is_duplicate = (col("previous_start_key") == col("start_key")) & (
        col("previous_end_key") == col("end_key")
    )
    chains = (
        order_stays(
            select_stays(events.filter(is_known_key("staff_key")), _ALL_READINGS_RULE)
        )
        .scan(
            previous_start_key=Lag(col("start_key")),
            first_row=_ALL_READINGS_RULE.first_row(),
        )
        .aggregate(
            ["first_row"],
            count("*").alias("stays"),
            F.max("in_room_duration").alias("longest_stay"),
            count_if(is_duplicate).alias("repeats"),
        )
    )
    daily_stats = chains.groupBy(DATE_KEY, "staff_key").agg(
        F.sum("stays").alias("stay_count"),
        F.max(col("stays") - col("repeats")).alias("longest_chain"),
        F.max("longest_stay").alias("longest_stay"),
        F.sum("repeats").alias("doubled_stays"),
    )
    return daily_stats.filter(parse_date_key(col(DATE_KEY)).isNotNull())


def detect_faulty_badges(
    spark: SparkSession, source: WarehouseSource, *, threshold: float = 3.0
) -> DataFrame:
    """Score each person-day against the baseline for all badges and flag outliers.

    The fault types are ``flickering`` (a very long chain of stays), ``stuck`` (a very long stay)
    and ``doubled`` (far more duplicate readings than expected). ``score`` is the highest of the
    three scores, in standard deviations. ``fault`` gives its type when ``score >= threshold``.
    """
    daily_stats = materialize(
        compute_daily_badge_stats(Warehouse.of(spark, source).events)
    )
    chain_quantiles, stay_quantiles, duplicate_rate = daily_stats.agg(
        percentile_approx("longest_chain", [_TYPICAL, _HIGH]),
        percentile_approx("longest_stay", [_TYPICAL, _HIGH]),
        (F.sum("doubled_stays") + 1) / (F.sum("stay_count") + 1),
    ).first()
    expected_duplicates = col("stay_count") * lit(duplicate_rate)
    top_fault = greatest(
        make_struct(
            score=_lognormal_z_score(col("longest_chain"), chain_quantiles),
            fault="flickering",
        ),
        make_struct(
            score=_lognormal_z_score(col("longest_stay"), stay_quantiles), fault="stuck"
        ),
        make_struct(
            score=_poisson_deviance_residual(col("doubled_stays"), expected_duplicates),
            fault="doubled",
        ),
    )
    is_faulty = top_fault["score"] >= threshold
    fault = when(is_faulty, top_fault["fault"])
    return daily_stats.withColumns(
        {"score": top_fault["score"], "is_faulty": is_faulty, "fault": fault}
    )


def _lognormal_z_score(value: Column, quantiles: list[int] | None) -> Column:
    """Return the z-score of ``value`` under a log-normal fit to two quantiles (robust to outliers)."""
    median, upper_quantile = quantiles or (1, 1)
    log_stddev = math.log(upper_quantile / median) / NormalDist().inv_cdf(_HIGH)
    return log(value / median) / max(log_stddev, MIN_LOG_SPREAD)


def _poisson_deviance_residual(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual if ``observed`` exceeds ``expected``, otherwise 0."""
    deviance = 2 * (observed * log(observed / expected) - (observed - expected))
    return when(observed > expected, sqrt(F.abs(deviance))).otherwise(0.0)
