"""Key-based bucketing of stored tables, so that a small batch scans only a small part of a table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_set,
    count_distinct,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
)

from wardlens.operators.joins import split_by_bloom_filter
from wardlens.sources.folders import materialize
from wardlens.sources.schemas import FACT_KEY
from wardlens.sources.tables import StoredTable, UnmergedTableView

BUCKET_COLUMN = "bucket"

_NUM_BUCKETS = 256

# A batch that spans more buckets than this is written to one mixed bucket, which all lookups scan.
_MAX_BUCKETS_PER_BATCH = 8
_MIXED_BUCKET = -1

# Up to this many keys are pushed down as an IN filter, which also skips row groups in sorted files.
_MAX_FILTER_KEYS = 1000

# Larger key sets use at most roughly this many range predicates, one per fixed-width key range.
# The range widths, in bits, are tried in order; the last is wide enough for any set of keys.
_MAX_RANGES = 64
_RANGE_BITS = (12, 18, 24, 30, 36, 46, 58)

# Rows are written without a shuffle only if the output files would average at least this many rows.
_MIN_ROWS_PER_FILE = 5_000
_SAMPLES_PER_FILE = 100
_KEY_RANGE_COLUMN = "_stretch"


@dataclass(frozen=True)
class KeyBuckets:
    """Assigns ranges of ``2 ** stretch_bits`` consecutive ``key`` values to buckets round-robin.

    Keys that arrive together tend to be close in value, so they share a few buckets. A bucket
    grows with its table, but scans skip the row groups that fall between the requested keys.
    """

    key: str
    stretch_bits: int

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` column. The key must not be null."""
        range_id = shiftright(self.key, self.stretch_bits)
        return df.withColumn(
            BUCKET_COLUMN, pmod(range_id, lit(_NUM_BUCKETS)).cast("int")
        )

    def tag_batch(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Like :meth:`tag`, for a batch that is appended to a log sorted by the key.

        A batch that spans many buckets would create a small file in each. It goes to the mixed
        bucket instead, where lookups skip the row groups and pages of other keys.
        """
        if num_buckets <= _MAX_BUCKETS_PER_BATCH:
            return self.tag(df)
        return df.withColumn(BUCKET_COLUMN, lit(_MIXED_BUCKET))

    def size_up(self, table: StoredTable, df: DataFrame) -> tuple[DataFrame, int]:
        """Sample the bucketed ``df`` to find key ranges already clustered in its input partitions.

        Return those ranges and a row count estimated from the same sample.
        """
        group_cols = [*table.partition_by, _KEY_RANGE_COLUMN]
        fraction = _SAMPLES_PER_FILE / _MIN_ROWS_PER_FILE
        sample = self._with_stretch(df).select(*group_cols).sample(fraction, seed=0)
        grouped = sample.withColumn("_task", spark_partition_id()).groupBy(*group_cols)
        range_stats = materialize(
            grouped.agg(
                F.count("*").alias("_rows"), count_distinct("_task").alias("_tasks")
            )
        )
        (sample_count,) = range_stats.agg(F.sum("_rows")).first()
        clustered_ranges = range_stats.filter(
            col("_rows") >= _SAMPLES_PER_FILE * col("_tasks")
        )
        return clustered_ranges.select(*group_cols), round(
            (sample_count or 0) / fraction
        )

    def place(
        self,
        table: StoredTable,
        df: DataFrame,
        other_df: DataFrame,
        clustered_ranges: DataFrame,
    ) -> DataFrame:
        """Union the bucketed ``df`` and ``other_df``, partitioned for writing to ``table``.

        Rows of ``df`` in the ``clustered_ranges`` from :meth:`size_up` keep their input partitions.
        All other rows are shuffled. Sampling only affects which rows are shuffled; none are lost.
        """
        splits = split_by_bloom_filter(
            self._with_stretch(df), clustered_ranges, clustered_ranges.columns
        )
        unclustered_df, clustered_df = (
            split.drop(_KEY_RANGE_COLUMN) for split in splits
        )
        return clustered_df.unionByName(
            table.place(unclustered_df.unionByName(other_df))
        )

    def read_near(
        self, table: StoredTable | UnmergedTableView, lookup_df: DataFrame
    ) -> DataFrame:
        """Read the part of ``table`` that may match ``lookup_df`` by key and, if present, by day."""
        lookup_df = self.tag(lookup_df)
        partition_cols = [
            name for name in table.partition_by if name in lookup_df.columns
        ]
        key = col(self.key)
        *partition_values, min_key, max_key, key_count, range_counts = lookup_df.agg(
            *map(collect_set, partition_cols),
            F.min(key),
            F.max(key),
            approx_count_distinct(key),
            array(
                *(approx_count_distinct(shiftright(key, b), 0.15) for b in _RANGE_BITS)
            ),
        ).first()
        partitions = dict(zip(partition_cols, partition_values))
        predicate = col(BUCKET_COLUMN).isin(
            [*partitions[BUCKET_COLUMN], _MIXED_BUCKET]
        ) & key.between(min_key, max_key)
        if key_count <= _MAX_FILTER_KEYS:
            predicate &= key.isin(
                [value for (value,) in lookup_df.select(key).distinct().collect()]
            )
        else:
            predicate &= self._in_ranges(lookup_df, range_counts)
        return table.read(partitions.get(table.partition_by[0]), predicate)

    def _with_stretch(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_KEY_RANGE_COLUMN, shiftright(self.key, self.stretch_bits))

    def _in_ranges(self, lookup_df: DataFrame, range_counts: list[int]) -> Column:
        """Build a predicate covering all keys in ``lookup_df``, given ``range_counts`` per width.

        Each source assigns keys from its own range, so a single min-to-max predicate would scan
        the full history of every source in between.
        """
        candidate_bits = (
            bits
            for bits, count in zip(_RANGE_BITS, range_counts)
            if count <= _MAX_RANGES
        )
        key = col(self.key)
        range_id = shiftright(self.key, next(candidate_bits, _RANGE_BITS[-1]))
        ranges = lookup_df.groupBy(range_id).agg(F.min(key), F.max(key)).collect()
        return reduce(
            or_, (key.between(min_key, max_key) for _, min_key, max_key in ranges)
        )


FACT_KEY_BUCKETS = KeyBuckets(FACT_KEY, 18)
SUMMARY_BUCKETS = KeyBuckets("summary_id", 16)
LOCATION_BUCKETS = KeyBuckets("location_key", 10)
