"""Report dates and point-in-time lookups of dimension versions."""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, lit

from wardlens.functions.clock import date_key, day_cutoff, parse_date_key
from wardlens.operators.periods import (
    PERIOD_COLUMNS,
    merge_periods,
    valid_at,
    with_period,
)
from wardlens.sources.schemas import DATE_KEY, VERSION_DATE_COLUMNS
from wardlens.sources.warehouse import Warehouse


def get_versions(
    warehouse: Warehouse, table_name: str, at: Column | None = None
) -> DataFrame:
    """Read a versioned table with its validity periods, filtered to rows valid at ``at`` if given."""
    versions = with_period(
        warehouse.table(table_name), *VERSION_DATE_COLUMNS[table_name]
    )
    return versions if at is None else versions.filter(valid_at(at))


def deduplicate_periods(
    periods: DataFrame, keys: list[str], at: Column | None = None
) -> DataFrame:
    """Merge periods by ``keys``, or, given ``at``, return distinct keys with both bounds set to it."""
    if at is None:
        return merge_periods(periods, keys)
    return (
        periods.select(*keys).distinct().withColumns(dict.fromkeys(PERIOD_COLUMNS, at))
    )


def get_date_keys(df: DataFrame) -> list[int | None]:
    """Collect the distinct date keys in ``df``, one per partition of a date-partitioned table."""
    return [key for (key,) in df.select(DATE_KEY).distinct().collect()]


def get_report_days(events: DataFrame) -> list[date]:
    """Collect the sorted, distinct valid dates in ``events``. The size is bounded at one per day."""
    days = events.select(DATE_KEY).distinct().select(parse_date_key(col(DATE_KEY)))
    return sorted(day for (day,) in days.collect() if day is not None)


def with_as_of_time(df: DataFrame) -> DataFrame:
    """Add ``as_of``, the reporting cutoff for the row's date, or null if the date key is invalid."""
    return df.withColumn("as_of", day_cutoff(parse_date_key(col(DATE_KEY))))


def explode_by_day(periods: DataFrame, days: Collection[date]) -> DataFrame:
    """Explode periods into one row per date key, for the ``days`` at whose cutoff they are valid."""
    report_dates = from_json(lit(json.dumps([str(day) for day in days])), "array<date>")
    valid_days = F.filter(
        report_dates.cast("array<timestamp_ntz>"),
        lambda day: (col("valid_from") <= day) & (day < col("valid_to")),
    )
    return (
        periods.withColumn("_day", explode(valid_days))
        .withColumn(DATE_KEY, date_key(col("_day")))
        .drop("_day", *PERIOD_COLUMNS)
    )
