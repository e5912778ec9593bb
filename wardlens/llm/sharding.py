"""A reproducible shuffle into equal shards, by a Feistel permutation of the row numbers.

A Feistel network permutes the numbers below a power of two. Applying it again until the result is
below the row count ("cycle walking"; Black and Rogaway, 2002) permutes the row numbers themselves.
Shard and slot then follow by division, with no random sort. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from wardlens.llm.documents import unique_column_name
from wardlens.llm.numbering import add_row_numbers

_FEISTEL_ROUNDS = 6

# The network's range is under twice the row count, so a walk ends with probability over one half
# at each step. One that is still going after this many is an error, not a silently wrong slot.
_MAX_CYCLE_WALK_STEPS = 128


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, which counts from 0 without gaps.

    Shard sizes differ by one row at most. The result depends on the rows and ``seed`` alone, not
    on their order or partitioning. Rows are numbered by ``doc_id``, nulls first, then by a hash of
    all columns; every copy of a repeated row gets a slot of its own. All columns pass through,
    whatever they hold, except that ``shard`` and ``slot`` are replaced. No rows give no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    place = unique_column_name(docs, "place")
    content = xxhash64(to_json(struct("*")))
    numbered, total = add_row_numbers(
        docs.withColumn(place, content), ["doc_id", place], place
    )
    return (
        numbered.withColumn(place, permute_index(col(place), total, seed))
        .withColumn("shard", (col(place) % shards).cast("int"))
        .withColumn("slot", call_function("div", col(place), lit(shards)))
        .drop(place)
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a folder per shard, whose files in name order hold its rows in slot order.

    A shard is divided over as many tasks as its size calls for. ``path`` must not exist.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def permute_index(number: Column, total: int, seed: int) -> Column:
    """Where the permutation of ``0 .. total - 1`` that ``seed`` chooses sends ``number``."""
    bits = max(2, (total - 1).bit_length())
    return aggregate(
        sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)),
        _feistel(number.cast("long"), bits, seed),
        lambda value, _: when(value < total, value).otherwise(
            _feistel(value, bits, seed)
        ),
        lambda value: when(value < total, value).otherwise(
            raise_error("a cycle walk did not end; choose another seed")
        ),
    )


def _feistel(value: Column, bits: int, seed: int) -> Column:
    """A permutation of the ``bits``-bit numbers. With odd ``bits`` the halves differ by one bit."""
    low_bits = bits // 2
    high_bits = bits - low_bits

    def step(current: Column, key: Column) -> Column:
        high = shiftright(current, low_bits)
        low = current.bitwiseAND(2**low_bits - 1)
        noise = xxhash64(lit(seed), key, low).bitwiseAND(2**high_bits - 1)
        return shiftleft(low, high_bits).bitwiseOR(high.bitwiseXOR(noise))

    return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), value, step)
