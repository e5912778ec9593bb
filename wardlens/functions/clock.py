"""Date and time arithmetic that is independent of the session time zone.

Every timestamp in the warehouse is a ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format``
and ``timestampdiff`` convert such values through the session time zone, which shifts them around
daylight saving transitions. The expressions in this module avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    dayofmonth,
    expr,
    last_day,
    lit,
    make_date,
    pmod,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
UNIT_SECONDS = {"second": 1, "minute": 60, "hour": SECONDS_PER_HOUR}

TimestampLike = datetime | date | str

# The epoch is 0001-01-01 rather than the Unix epoch, so epoch seconds are never negative and
# integer division always rounds down.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_literal(value: TimestampLike | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates map to midnight; strings must be in ISO format."""
    iso_string = (
        None if value is None else datetime.fromisoformat(str(value)).isoformat()
    )
    return lit(iso_string).cast("timestamp_ntz")


def day_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def day_cutoff(timestamp: Column) -> Column:
    """Return 23:59:01 on the date of ``timestamp``, the as-of time for full-day reports."""
    return day_start(timestamp) + expr("INTERVAL '23:59:01' HOUR TO SECOND")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add whole seconds to ``timestamp``, preserving its fractional seconds."""
    return timestamp + seconds.cast("bigint").cast("interval second")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert ``timestamp`` to whole seconds since 0001-01-01 (not the Unix epoch).

    Days and hours start at exact multiples of their length in seconds.
    """
    return (timestamp - expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp. Inverse of :func:`to_epoch_seconds`."""
    return add_seconds(expr(_EPOCH), epoch_seconds)


def floor_to_multiple(seconds: Column, width: int) -> Column:
    """Round ``seconds`` down to a multiple of ``width``."""
    return seconds - pmod(seconds, lit(width))


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return from_epoch_seconds(
        floor_to_multiple(to_epoch_seconds(timestamp), SECONDS_PER_HOUR)
    )


def date_key(timestamp: Column) -> Column:
    """Return the date of ``timestamp`` as a yyyyMMdd integer."""
    date_col = timestamp.cast("date")
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def parse_date_key(key: Column) -> Column:
    """Parse a yyyyMMdd integer into a date, returning null if it is invalid."""
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    month_start = make_date(year, month, lit(1))
    return when(
        year.between(1000, 9999) & month.between(1, 12),
        when(
            day.between(1, dayofmonth(last_day(month_start))),
            date_add(month_start, day - 1),
        ),
    )


def is_weekend(timestamp: Column) -> Column:
    """Return whether ``timestamp`` falls on a Saturday or Sunday."""
    return weekday(timestamp.cast("date")) >= 5
