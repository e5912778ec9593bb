"""Skew-tolerant window functions over ordered groups of any size.

``Window.partitionBy(keys)`` sorts each group in one task, which fails when a single location or
badge holds a third of the data. :class:`OrderedGroups` uses that plain window for regular
groups. Hot groups are range-partitioned into slices that are scanned in parallel, and each slice
resumes from a one-row summary of the preceding slices. Both paths return the same rows, and
neither writes intermediate files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    from_json,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wardlens.operators.hot_groups import HotGroups, get_hot_group_threshold
from wardlens.operators.joins import join_on, union_all

# Caps the slice boundaries, which are embedded in the plan, and the broadcast slice summaries.
MAX_SLICES = 10_000

_SLICES_PER_HOT_THRESHOLD = 8
_SAMPLES_PER_SLICE = 32
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_SLICE, _POSITION = "_slice", "_position"


class Scan(Protocol):
    """A prefix scan: a window function over the rows so far that can be resumed mid-group."""

    def over(self, window: WindowSpec) -> Column:
        """Compute the value using only the rows in ``window``."""

    def summary(self, position: Column) -> Column:
        """Aggregate one slice into the state that later slices need."""

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Combine the summaries of all preceding slices."""

    def resume(self, carry_in: Column, window: WindowSpec) -> Column:
        """Compute the value from the rows in ``window`` and the state of the preceding slices."""


@dataclass(frozen=True)
class Lag:
    """The previous row's ``value``, or null on the first row of a group."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value).over(window)

    def summary(self, position: Column) -> Column:
        return max_by(self.value, position)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)

    def resume(self, carry_in: Column, window: WindowSpec) -> Column:
        return when(row_number().over(window) == 1, carry_in).otherwise(
            self.over(window)
        )


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a non-null ``value``, including the current row."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_frame(window, 0))

    def summary(self, position: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_cumulative_frame(slice_window, -1))

    def resume(self, carry_in: Column, window: WindowSpec) -> Column:
        return coalesce(carry_in, lit(0)) + self.over(window)


@dataclass(frozen=True)
class RunningMax:
    """The cumulative maximum of ``value``, ignoring nulls and optionally the current row."""

    value: Column
    include_current: bool = True

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(
            _cumulative_frame(window, 0 if self.include_current else -1)
        )

    def summary(self, position: Column) -> Column:
        return F.max(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.max(summary).over(_cumulative_frame(slice_window, -1))

    def resume(self, carry_in: Column, window: WindowSpec) -> Column:
        return greatest(carry_in, self.over(window))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, nulls first.

    For regular groups, any number of :meth:`scan` steps and a final :meth:`aggregate` share one
    shuffle and one sort.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotGroups | None = None,
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``, splitting hot groups into slices.

        If ``df`` is expensive to compute, pass the ``hot`` groups of its source table.
        Their keys may be any subset of ``keys``.
        """
        if hot is None:
            hot = HotGroups.find(df, keys)
        if not set(hot.keys) <= set(keys):
            raise ValueError(
                f"hot groups on {hot.keys} would tear apart groups on {tuple(keys)}"
            )
        if not hot:
            return cls(tuple(keys), tuple(order), df, None)
        regular_df, hot_df = hot.split(df)
        return cls(
            tuple(keys),
            tuple(order),
            regular_df,
            _assign_range_slices(hot_df, keys, order),
        )

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        regular_df = self.whole.withColumns(
            {name: scan.over(window) for name, scan in scans.items()}
        )
        sliced_df = None if self.sliced is None else self._scan_slices(scans)
        return replace(self, whole=regular_df, sliced=sliced_df)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a row-wise transformation that preserves all columns, such as a filter."""
        sliced_df = None if self.sliced is None else func(self.sliced)
        return replace(self, whole=func(self.whole), sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return union_all(self._parts())

    def aggregate(self, group_cols: Sequence[str], *aggregates: Column) -> DataFrame:
        """Aggregate by the group keys and ``group_cols``, reusing the shuffle from the scans."""
        return union_all(
            part.groupBy(*self.keys, *group_cols).agg(*aggregates)
            for part in self._parts()
        )

    def reduce(
        self,
        aggregates: Sequence[Column],
        combine: Callable[[Column], Sequence[Column]],
    ) -> DataFrame:
        """Reduce each group to one row, for ``aggregates`` that need their rows sorted or in memory.

        Hot groups are partially aggregated per slice. ``combine`` takes the slice ID column and
        returns the aggregates that merge those partial results.
        """
        reduced = self.whole.groupBy(*self.keys).agg(*aggregates)
        if self.sliced is None:
            return reduced
        partials = self.sliced.groupBy(*self.keys, _SLICE).agg(*aggregates)
        return reduced.unionByName(
            partials.groupBy(*self.keys).agg(*combine(col(_SLICE)))
        )

    def _parts(self) -> list[DataFrame]:
        if self.sliced is None:
            return [self.whole]
        return [self.whole, self.sliced.drop(_SLICE, _POSITION)]

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        carry_cols = {name: f"_carried_{name}" for name in scans}
        summaries = self.sliced.groupBy(*slice_keys).agg(
            *(scan.summary(col(_POSITION)).alias(name) for name, scan in scans.items())
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_df = summaries.select(
            *slice_keys,
            (row_number().over(slice_window) > 1).alias("_resumes"),
            *(
                scan.carry(col(name), slice_window).alias(carry_cols[name])
                for name, scan in scans.items()
            ),
        )
        # Small enough to broadcast: only groups that span a boundary carry state, a few rows each.
        carry_df = broadcast(carry_df.filter("_resumes").drop("_resumes"))
        window = Window.partitionBy(*slice_keys).orderBy(_POSITION)
        scan_exprs = {
            name: scan.resume(col(carry_cols[name]), window)
            for name, scan in scans.items()
        }
        return (
            join_on(self.sliced, carry_df, slice_keys, "left")
            .withColumns(scan_exprs)
            .drop(*carry_cols.values())
        )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` by ``keys`` and ``order`` into slices of roughly equal size.

    Boundaries are computed once, so a row's slice and position depend only on its values and task
    retries are deterministic. Exact duplicates are shuffled as one row with a count. Duplicates
    that fall on a boundary are spread over several slices, and exploded only after the shuffle.
    """
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).alias("_content")
    sort_key = struct(*keys, *order, row_hash)
    boundaries, num_slices, slice_size = _compute_slice_boundaries(
        df.select(sort_key.alias("_mark"))
    )

    num_copies = col("_copies")
    first_copy = col("_first")
    step = col("_step")
    is_boundary = equal_null(get(boundaries, "_below"), "_mark")
    collapsed_df = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_mark", sort_key)
        .withColumn("_below", _bisect_left(col("_mark"), boundaries, num_slices))
        .withColumn("_step", when(is_boundary, slice_size).otherwise(num_copies))
        .withColumn("_first", explode(sequence(lit(0), num_copies - 1, step)))
        .withColumn(_SLICE, struct("_below", is_boundary, first_copy))
    )
    return (
        collapsed_df.repartition(num_slices, *keys, _SLICE)
        .withColumn(
            "_copy",
            explode(sequence(first_copy, least(first_copy + step, num_copies) - 1)),
        )
        .select(*df.columns, _SLICE, struct("_mark", "_copy").alias(_POSITION))
    )


def _compute_slice_boundaries(sort_keys: DataFrame) -> tuple[Column, int, int]:
    """Return a constant array of evenly spaced sort keys, the slice count and the rows per slice."""
    total_rows = sort_keys.count()
    slice_size = max(
        get_hot_group_threshold(sort_keys.sparkSession) // _SLICES_PER_HOT_THRESHOLD,
        total_rows // MAX_SLICES + 1,
    )
    stride = min(slice_size, _SAMPLES_PER_SLICE)
    sorted_sample = sort_array(collect_list("_mark"))
    quantiles = F.filter(sorted_sample, lambda _, index: index % stride == stride - 1)
    (boundaries_json,) = (
        sort_keys.sample(stride / slice_size, seed=0)
        .agg(to_json(quantiles, _MICROSECOND_TIMESTAMP_OPTIONS))
        .first()
    )
    boundaries = from_json(
        lit(boundaries_json),
        ArrayType(sort_keys.schema["_mark"].dataType),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )
    return sort_array(boundaries), total_rows // slice_size + 1, slice_size


def _bisect_left(value: Column, sorted_array: Column, approx_length: int) -> Column:
    """Count the elements of ``sorted_array`` that are less than ``value``, using binary search."""
    strides = [2**power for power in range(approx_length.bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return F.aggregate(lit(strides), lit(0), advance)


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)
