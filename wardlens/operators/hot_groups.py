"""Skew detection: find the groups that are too large to sort in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc, grouping_id

from wardlens.operators.joins import join_on
from wardlens.session import estimate_task_count
from wardlens.sources.folders import materialize

HOT_GROUP_ROWS_SETTING = "spark.wardlens.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 500_000

# Caps the broadcast list of hot keys. Any group outside the largest 50,000 holds under
# 1/50,000 of the rows, and is processed in a single task like a regular group.
MAX_HOT_GROUPS = 50_000

# Expected number of sampled rows for a group whose size is exactly the hot threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 200


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count at which a group is split across multiple tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


@dataclass(frozen=True)
class HotGroups:
    """A small, fixed list of skewed keys. It affects the execution strategy, never the result.

    ``total_rows`` is the estimated row count of the table in which the keys were found.
    """

    keys: tuple[str, ...]
    groups: DataFrame | None
    total_rows: int = 0

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], max_threshold: float = math.inf
    ) -> HotGroups:
        """Detect hot groups from a sample of the key columns. Triggers one small Spark job.

        ``max_threshold`` caps the configured row count at which a group is considered hot.
        """
        threshold = min(max_threshold, get_hot_group_threshold(df.sparkSession))
        fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
        sample = df.select(*keys).sample(fraction, seed=0)
        counts = sample.groupingSets([list(keys), []], *keys).agg(
            count("*").alias("_size"), grouping_id().alias("_is_total")
        )
        hot_counts = counts.filter(
            (col("_size") >= threshold * fraction) | (col("_is_total") > 0)
        )
        sorted_counts = hot_counts.orderBy(desc("_is_total"), desc("_size"))
        top_counts = sorted_counts.limit(MAX_HOT_GROUPS + 1).toArrow()
        total_rows = round(sum(top_counts["_size"][:1].to_pylist()) / fraction)
        return cls(
            tuple(keys), _to_keys_df(top_counts[1:], counts.select(*keys)), total_rows
        )

    def __bool__(self) -> bool:
        return self.groups is not None

    def among(self, df: DataFrame, keys: Sequence[str]) -> HotGroups:
        """Return the hot groups whose ``keys`` occur in ``df``."""
        return self._narrowed(df, keys, "left_semi")

    def outside(self, df: DataFrame, keys: Sequence[str]) -> HotGroups:
        """Return the hot groups whose ``keys`` do not occur in ``df``."""
        return self._narrowed(df, keys, "left_anti")

    def _narrowed(self, df: DataFrame, keys: Sequence[str], how: str) -> HotGroups:
        if not self:
            return self
        groups = join_on(self.groups, df.select(*keys).distinct(), keys, how)
        return replace(self, groups=_to_keys_df(groups.toArrow(), groups))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of regular groups and the rows of hot groups."""
        hot_keys = broadcast(self.groups)
        return (
            join_on(df, hot_keys, self.keys, "left_anti"),
            join_on(df, hot_keys, self.keys, "left_semi"),
        )


NO_HOT_GROUPS = HotGroups((), None)


def per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, HotGroups | None], DataFrame],
    hot: HotGroups | None = None,
    by_range: bool = False,
) -> DataFrame:
    """Apply ``transform`` with a single shuffle. Its steps must group by ``keys`` or a superset.

    Regular groups are repartitioned once and passed to ``transform`` with ``NO_HOT_GROUPS``. Hot
    groups are materialized without a shuffle, and each step applies its own skew handling to them.

    The partition count is derived from the row count, because adaptive query execution (AQE) sizes
    partitions by compressed bytes and would give one task many millions of narrow rows. If ``df``
    is expensive to compute, pass the ``hot`` groups of its source table. ``by_range`` uses range
    partitioning, so adjacent groups share a partition.
    """
    if hot is None:
        hot = HotGroups.find(df, keys)
    regular_df, hot_df = hot.split(df) if hot else (df, None)
    repartition = regular_df.repartitionByRange if by_range else regular_df.repartition
    num_partitions = estimate_task_count(df.sparkSession, hot.total_rows)
    is_small = num_partitions <= df.sparkSession.sparkContext.defaultParallelism
    result = transform(
        repartition(*keys) if is_small else repartition(num_partitions, *keys),
        NO_HOT_GROUPS,
    )
    return (
        result
        if hot_df is None
        else result.unionByName(transform(materialize(hot_df), None))
    )


def _to_keys_df(table: pa.Table, template_df: DataFrame) -> DataFrame | None:
    if not len(table):
        return None
    return template_df.sparkSession.createDataFrame(
        table.select(template_df.columns), template_df.schema
    )
