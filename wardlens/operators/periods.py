"""Validity periods for slowly changing dimensions (SCD type 2).

A *period* is the pair of columns ``valid_from`` and ``valid_to``, both inclusive. A version's
start and end dates are truncated to midnight, so on its last day it is valid only at midnight
itself. Working with periods avoids expanding a dimension to one row per reported day.

Every window in this module runs over one row per key and midnight, so the number of calendar days
bounds its partition size even when a key has millions of versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lead, least, when

from wardlens.functions.clock import day_start
from wardlens.functions.records import explode_structs, make_struct
from wardlens.operators.joins import join_on

PERIOD_COLUMNS = ("valid_from", "valid_to")
ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"

_NON_EMPTY_PERIOD = "valid_from <= valid_to"


def with_period(versions: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Add the period columns, dropping versions that have a null date or end before they start."""
    period_exprs = {
        "valid_from": day_start(col(start_col)),
        "valid_to": day_start(col(end_col)),
    }
    return versions.withColumns(period_exprs).filter(_NON_EMPTY_PERIOD)


def valid_at(timestamp: Column) -> Column:
    """Return whether the row's period contains ``timestamp``."""
    return timestamp.between(col("valid_from"), col("valid_to"))


def join_as_of(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str = "as_of",
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Point-in-time join ``df`` on ``keys`` to every row of ``periods`` valid at ``time_col``."""
    condition = valid_at(col(time_col))
    if where is not None:
        condition &= where
    return join_on(df, periods, keys, how, condition).drop(*PERIOD_COLUMNS)


def clip_periods(
    periods: DataFrame, start: Column | str, end: Column | str
) -> DataFrame:
    """Clip each period to the inclusive range from ``start`` to ``end``, dropping empty results."""
    clipped = {
        "valid_from": greatest("valid_from", start),
        "valid_to": least("valid_to", end),
    }
    return periods.withColumns(clipped).filter(_NON_EMPTY_PERIOD)


def intersect_periods(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two versioned tables on ``key``, keeping the intersection of their periods."""
    right = right.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    return clip_periods(left.join(right, key), "_from", "_to").drop("_from", "_to")


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping periods into disjoint ones."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    prev_max_end = F.max("valid_to").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(col("valid_from") <= prev_max_end, None).otherwise(
        col("valid_from")
    )
    return (
        periods.groupBy(*keys, "valid_from")
        .agg(F.max("valid_to").alias("valid_to"))
        .withColumn("_opens", island_start)
        .withColumn("_run", F.max("_opens").over(window))
        .groupBy(*keys, col("_run").alias("valid_from"))
        .agg(F.max("valid_to").alias("valid_to"))
    )


def count_overlapping_periods(
    periods: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Split each key's timeline at every period boundary and count active periods in ``count_col``.

    The resulting periods of a key are disjoint. Gaps with no active period are omitted.
    """
    deltas = explode_structs(
        make_struct(valid_from=col("valid_from"), _change=1),
        make_struct(valid_from=col("valid_to") + expr(ONE_MICROSECOND), _change=-1),
    )
    window = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        periods.select(*keys, deltas)
        .groupBy(*keys, "valid_from")
        .agg(F.sum("_change").alias("_change"))
        .select(
            *keys,
            "valid_from",
            (lead("valid_from").over(window) - expr(ONE_MICROSECOND)).alias("valid_to"),
            F.sum("_change").over(window).alias(count_col),
        )
        .filter(col(count_col) > 0)
    )


def resolve_periods_by_rank(
    periods: DataFrame, keys: Sequence[str], rank_col: str
) -> DataFrame:
    """Return disjoint periods per key, each with the maximum ``rank_col`` of the rows valid in it."""
    candidates = periods.groupBy(*keys, *PERIOD_COLUMNS).agg(
        F.max(rank_col).alias(rank_col)
    )
    segments = count_overlapping_periods(candidates, keys, "_rivals").select(
        *keys, col("valid_from").alias("_from"), col("valid_to").alias("_to")
    )
    return (
        join_as_of(segments, candidates, keys, "_from")
        .groupBy(*keys, col("_from").alias("valid_from"), col("_to").alias("valid_to"))
        .agg(F.max(rank_col).alias(rank_col))
    )
