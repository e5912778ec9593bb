"""Filter predicates for the fact table and its dimensions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    rtrim,
    trim,
    when,
)

from wardlens.functions.text import parse_integer

# Bed names that denote non-bed locations, such as corridors or stations.
NO_BED_NAME = "0"
NO_BED_NUMBERS = (100, 199)


def all_not_null(*columns: str) -> Column:
    """Check that none of ``columns`` is null."""
    return reduce(and_, (isnotnull(name) for name in columns))


def is_known_key(key: str) -> Column:
    """Check that the key refers to a known dimension member; zero or negative means "unknown"."""
    return col(key) > 0


def is_stay(longer_than: int = 0) -> Column:
    """Check that the event's in-room duration exceeds ``longer_than``."""
    return col("in_room_duration") > longer_than


def is_complete() -> Column:
    """Check that the event belongs to a closed summary."""
    return col("group_complete_indr") == 1


def is_attributed() -> Column:
    """Check that the event has a duration (including zero) and a known staff member or role."""
    return all_not_null("in_room_duration") & (
        is_known_key("staff_key") | is_known_key("service_level_key")
    )


def is_bed(strict: bool = False) -> Column:
    """Check that the ``dim_location`` row is a patient bed.

    A blank bed name is treated as number 0. A non-numeric name is not a bed, or fails the job
    with an error if ``strict`` is set.
    """
    bed_name = trim("bed_name")
    bed_number = when(bed_name == "", 0).otherwise(parse_integer(bed_name, "int"))
    if strict:
        parse_error = raise_error(concat(lit("bed name is not a number: "), bed_name))
        bed_number = when(bed_name.isNotNull(), coalesce(bed_number, parse_error))
    return (
        is_known_key("bed_id")
        & (rtrim("bed_name") != NO_BED_NAME)
        & ~bed_number.between(*NO_BED_NUMBERS)
    )
