"""A count-min sketch (Cormode and Muthukrishnan, 2005) for finding candidate duplicate keys.

Each key increments one counter per row of the sketch, and its estimate is the minimum of those.
Collisions can only raise the estimate, so there are no false negatives. Counters saturate at two.

A useful sketch has more counters than the corpus has keys, so it is never held on one machine. Each
block sketches its own keys, and each shard merges one range of counters across all blocks. A
block's sketch is sparse, so it is shuffled as a list of counter indices, one entry per count, at
about two bytes each. Each block receives only the part of the merged sketch that it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wardlens.llm.arrays import (
    filter_and_delta_encode,
    splitmix64,
    delta_encode,
    delta_decode,
)
from wardlens.llm.blocks import (
    DocumentBlocks,
    build_routing_table,
    compute_num_blocks,
    get_keys_per_block,
)


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch with ``depth`` rows, each split into ``shards`` ranges of ``width`` counters."""

    shards: int
    depth: int
    width: int

    @classmethod
    def sized(
        cls, spark: SparkSession, num_keys: float, depth: int, counters_per_key: float
    ) -> CountMinSketch:
        """Size a sketch for about ``num_keys``; one in ``counters_per_key ** depth`` is overestimated."""
        width = max(1, int(counters_per_key * get_keys_per_block(spark)))
        return cls(compute_num_blocks(spark, num_keys), depth, width)

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """Return the counter index of each 64-bit key in each row of the sketch."""
        row = np.arange(self.depth)[:, None]
        column = splitmix64(keys ^ splitmix64(row + 1)) % np.uint64(
            self.shards * self.width
        )
        return column.view(np.int64) * self.depth + row

    def merged(
        self, blocks: DocumentBlocks, get_cells: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Build and merge all block sketches, returning responses for :func:`is_estimated_duplicate`."""
        sketches = blocks.map(
            lambda block: self.sketch(block, get_cells(block)),
            "shard int, block int, cells binary",
        )
        return blocks.answer(sketches, merge, "block int, cells binary")

    def sketch(self, block: pa.RecordBatch, cells: np.ndarray) -> pa.Table:
        """Build the sketch of one block, with one row per shard in which it has a nonzero counter."""
        cells = np.sort(cells, axis=None)
        within_cap = np.ones(len(cells), bool)
        within_cap[2:] = cells[2:] != cells[:-2]
        cells = cells[within_cap]
        routing_table, offsets = build_routing_table(
            block, cells // (self.width * self.depth)
        )
        return routing_table.append_column("cells", delta_encode(cells, offsets))


def merge(sketches: pa.Table) -> pa.Table:
    """Sum ``sketches`` and return, for each block, its counters with a total of at least two."""
    cells, offsets = delta_decode(sketches["cells"])
    sorted_cells = np.sort(cells)
    is_saturated = _is_in(
        cells, sorted_cells[1:][sorted_cells[1:] == sorted_cells[:-1]]
    )
    return sketches.select(["block"]).append_column(
        "cells", filter_and_delta_encode(cells, offsets, is_saturated)
    )


def is_estimated_duplicate(cells: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return whether each key's estimate reaches two, given its sketched :meth:`CountMinSketch.cells`."""
    saturated_cells, _ = delta_decode(responses["cells"])
    return _is_in(cells.ravel(), saturated_cells).reshape(cells.shape).all(axis=0)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
