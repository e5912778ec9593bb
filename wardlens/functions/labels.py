"""Display labels for reports. A label is null if any of its components is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

from wardlens.functions.clock import SECONDS_PER_HOUR

# Placeholder name for stays that have a role but no identified staff member.
UNKNOWN_PERSON = "Unknown User"


def bed_label() -> Column:
    """Format a ``dim_location`` row as room and bed, e.g. ``101-2``."""
    return concat("room_name", lit("-"), "bed_name")


def person_label() -> Column:
    """Format a ``dim_staff`` row as ``Last, First``."""
    return concat("staff_last_name", lit(", "), "staff_first_name")


def visitor_label() -> Column:
    """Format a roster row's staff name and role, e.g. ``Last, First (RN)``."""
    return concat("staff_name", lit(" ("), "level_name", lit(")"))


def hour_label(
    hour: Column | str = "hour_of_day_ampm", am_pm: Column | str = "ampm"
) -> Column:
    """Format the hour of a ``dim_time`` row in 12-hour notation, e.g. ``7 AM``."""
    return concat(hour, lit(" "), am_pm)


def duration_label() -> Column:
    """Format a ``dim_time`` row as a duration: ``MM:SS`` if under an hour, otherwise ``HH:MM:SS``."""
    mm_ss = concat("minute_of_hour", lit(":"), "second_of_minute")
    is_under_one_hour = col("seconds_past_midnight") < SECONDS_PER_HOUR
    return when(is_under_one_hour, mm_ss).otherwise(col("time_of_day_military"))
