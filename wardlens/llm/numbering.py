"""Assign global row numbers without a single-partition window, using only built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from wardlens.sources.folders import materialize

# ``monotonically_increasing_id`` stores the row position in these low bits and the partition ID above.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Add consecutive zero-based row numbers in ``output_col``, ordered by ``order_by``.

    Rows are range-partitioned, sorted and materialized with their position in the partition, so
    executor loss cannot change the numbering. Only one count per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    offsets = partition_offsets(indexed_df, partition_id, count("*"))
    position = col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    return NumberedRows(
        indexed_df.withColumn(
            output_col, long_array_literal(offsets)[partition_id] + position
        ),
        offsets[-1],
    )


def partition_offsets(
    df: DataFrame, partition_id: Column, size_agg: Column
) -> list[int]:
    """Return each partition's start offset (the prefix sum of ``size_agg``), then the grand total."""
    sizes = dict(df.groupBy(partition_id).agg(size_agg).collect())
    return [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant array column from a single literal, regardless of the number of ``values``."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
