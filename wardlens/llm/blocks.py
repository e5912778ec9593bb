"""Multi-pass processing of partitioned rows, with corpus-wide lookups between passes.

Rows are hash-partitioned once into *blocks* that each fit in a task. Each *shard* owns a hash
range. A block sends one row of requests to each shard and receives one row of responses. Requests
are deduplicated within a block, so a passage shared by most documents does not skew any shard. The
mapping from requests to documents stays in the block, so ids and positions need not be shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from wardlens.llm.arrays import run_offsets
from wardlens.llm.tasks import released, ship_library

BLOCK_KEYS_SETTING = "spark.wardlens.blockKeys"

# A task needs about 200 bytes of memory per key in its block.
DEFAULT_BLOCK_KEYS = 1_000_000

# Used to estimate the word count of a corpus from its size in bytes.
BYTES_PER_WORD = 7


def get_keys_per_block(spark: SparkSession) -> int:
    """Return the target number of keys, such as text windows, per block."""
    return int(spark.conf.get(BLOCK_KEYS_SETTING, str(DEFAULT_BLOCK_KEYS)))


def compute_num_blocks(spark: SparkSession, num_keys: float) -> int:
    """Return the block count for ``num_keys``. It scales with the data to bound task size."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_keys / get_keys_per_block(spark)),
    )


@dataclass(frozen=True)
class DocumentBlocks:
    """``rows`` with a unique ``doc`` key, partitioned into ``count`` blocks with as many shards.

    Passes within the same query reuse a single shuffle of the rows.
    """

    rows: DataFrame
    count: int

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block's rows, sorted by ``doc``, and its ``responses`` if given."""
        block_id = pmod(xxhash64("doc"), lit(self.count)).cast("int")
        blocks = self._dealt(self.rows.withColumn("block", block_id), "block")
        if responses is None:
            return blocks.applyInArrow(
                lambda rows: released(func(_to_sorted_batch(rows))), schema
            )
        return blocks.cogroup(self._dealt(responses, "block")).applyInArrow(
            lambda rows, block_responses: released(
                func(_to_sorted_batch(rows), block_responses)
            ),
            schema,
        )

    def answer(
        self, requests: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Group ``requests`` by shard and apply ``func`` to each group."""
        shards = self._dealt(requests, "shard")
        return shards.applyInArrow(
            lambda shard_requests: released(func(shard_requests)), schema
        )

    def _dealt(self, df: DataFrame, partition_col: str) -> GroupedData:
        ship_library(df.sparkSession)
        return df.repartitionById(self.count, partition_col).groupBy(partition_col)


def build_routing_table(
    block: pa.RecordBatch, shard_ids: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return a (``shard``, ``block``) row per run of sorted ``shard_ids``, and the run offsets."""
    offsets = run_offsets(shard_ids)
    block_ids = pa.repeat(block["block"][0], len(offsets) - 1)
    return (
        pa.table(
            {"shard": shard_ids[offsets[:-1]].astype(np.int32), "block": block_ids}
        ),
        offsets,
    )


def _to_sorted_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(table.sort_by("doc").to_batches())
