"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    equal_null,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

MAX_BROADCAST_ROWS = 100_000

# The Bloom filter has at most 2 ** 20 64-bit words, and each key sets three bits in one word. The
# false positive rate is under 1% with 3 million keys and about 10% with 13 million.
_BLOOM_WORD_BITS = 20
_BLOOM_BITS_PER_KEY = 3


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides were shuffled for
    that join and nothing downstream relies on its partitioning. A plain join against
    ``groupBy(keys)``, or one followed by it, does not qualify and leaves a hot key in one task.
    Null-safe keys are hashed differently from plain ones, so this join always qualifies.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, without shuffling the whole group to one task."""
    return join_on(df, df.groupBy(*keys).agg(*aggregates), keys)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``max_rows`` rows.

    AQE makes the same decision, but only after the other side has been shuffled.
    """
    return broadcast(df) if df.count() <= max_rows else df


def fetch_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Collect ``df`` and return it with a broadcast hint, or ``None`` if it exceeds ``max_rows``.

    Use this for a join side that is expensive to compute: a single job counts the rows and sends
    them to the driver only if they are within the limit.
    """
    aggregated = df.limit(max_rows + 1).agg(collect_list(struct("*")).alias("rows"))
    collected = aggregated.filter(size("rows") <= max_rows).toArrow()["rows"]
    if not len(collected):
        return None
    table = pa.Table.from_struct_array(collected[0].values)
    return broadcast(df.sparkSession.createDataFrame(table, df.schema))


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` are definitely not in ``lookup_df`` and possible matches.

    The Bloom filter has a bounded size, so ``df`` is not shuffled regardless of the number of keys.
    Remove false positives from the second result with an inner or left join: Spark would push a
    semi or anti join down below the filter. Null keys match each other.
    """
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys))
    word_index = shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS)
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BLOOM_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probed.filter(~might_match).select(*df.columns), probed.filter(
        might_match
    ).select(*df.columns)


def bloom_semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join ``df`` to ``lookup_df`` on ``keys``, dropping most non-matches before the shuffle."""
    _, candidates = split_by_bloom_filter(df, lookup_df, keys)
    return join_on(candidates, lookup_df.select(*keys).distinct(), keys)


def filter_to_range_of(df: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to rows whose ``column`` is between its minimum and maximum in ``lookup_df``.

    Applied before a join on a key that increases over time, this lets the scan skip older files.
    """
    min_value, max_value = lookup_df.agg(F.min(column), F.max(column)).first()
    return df.filter(col(column).between(min_value, max_value))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
