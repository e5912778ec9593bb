"""Exact percentiles from a histogram."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, Fraction],
    *aggregates: Column,
) -> DataFrame:
    """Compute each group's nearest-rank percentiles (rank ``ceil(p * n)``) and any ``aggregates``.

    ``histogram`` has one row per group and distinct ``value_col``, so a task sorts only a group's
    distinct values, regardless of how many rows they represent.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = histogram.withColumns(
        {
            "_through": F.sum(weight_col).over(window),
            "_total": F.sum(weight_col).over(unbounded_window),
        }
    )

    def percentile_expr(p: Fraction) -> Column:
        reaches_rank = col("_through") * p.denominator >= col("_total") * p.numerator
        return F.min(when(reaches_rank, col(value_col)))

    return cumulative_df.groupBy(*keys).agg(
        *(percentile_expr(p).alias(name) for name, p in percentiles.items()),
        *aggregates,
    )
