"""Name normalization, comma-separated list handling and strict parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    rtrim,
    sort_array,
    split,
    trim,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)


def text(value: str | None) -> Column:
    """Return a literal that has string type even when ``value`` is null."""
    return lit(value).cast("string")


def normalize_for_match(name: Column) -> Column:
    """Lowercase a stored unit or role name and trim trailing spaces for comparison."""
    return lower(rtrim(name))


def lower_trim(name: Column) -> Column:
    """Lowercase a name and trim leading and trailing spaces."""
    return lower(trim(name))


def split_list(items: Column) -> Column:
    """Split a comma-separated list into trimmed items, preserving empty and duplicate ones."""
    return split(trim(items), " *, *")


def parse_name_set(items: Column) -> Column:
    """Parse a list into sorted, distinct names comparable with :func:`normalize_for_match`."""
    return sort_array(array_distinct(split_list(lower(items))))


def parse_integer(field: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if invalid or on overflow."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))


def parse_timestamp(field: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss[.ffffff]`` timestamp; null if malformed or invalid."""
    return when(field.rlike(_TIMESTAMP_PATTERN), field.try_cast("timestamp_ntz"))
