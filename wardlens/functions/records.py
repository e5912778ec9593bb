"""Column helpers for building rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, inline, lit, struct


def make_struct(**fields: object) -> Column:
    """Build a struct from the given fields, wrapping non-column values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(*structs: Column) -> Column:
    """Explode each input row into one row per struct, with the struct fields as columns."""
    return inline(array(*structs))


def coalesce_zero(name: str) -> Column:
    """Replace nulls with zero, such as in a count column after an outer join."""
    return coalesce(name, lit(0)).alias(name)
