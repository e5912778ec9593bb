"""Filter out sets that cannot have a match before any full tokens are shuffled.

A token unique to one set cannot contribute to an overlap. A count-min sketch detects such tokens
using a few bytes each, and never reports a shared token as unique. It does not need to find all of
them: a set is pruned as soon as it has more unique tokens than the threshold allows, so only one
range of token hashes is sketched. Sets are pruned only when they provably cannot match, so there
are no false negatives.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardlens.llm.arrays import (
    sizes_to_offsets,
    hash_range_ids,
    delta_encode,
    delta_decode,
)
from wardlens.llm.blocks import BYTES_PER_WORD, DocumentBlocks
from wardlens.llm.count_min import CountMinSketch, is_estimated_duplicate
from wardlens.llm.jaccard.shingles import BYTES_PER_BATCH, shingle_sets, sort_segments
from wardlens.llm.tasks import Batches, map_batches, rebatch_by_size

# The sketched hash range covers this multiple of the fraction of unique tokens a set may have.
_MARGIN = 1.5
_COUNTERS_PER_TOKEN = 32


@dataclass(frozen=True)
class CandidateFilter:
    """Prefilter for sets of ``width``-word shingles at a Jaccard threshold of ``percent``."""

    width: int
    percent: int
    sketched_percent: int
    sketch: CountMinSketch

    @classmethod
    def sized(
        cls, spark: SparkSession, text_bytes: int, width: int, percent: int
    ) -> CandidateFilter:
        sketched_percent = min(100, 1 + int(_MARGIN * (100 - percent)))
        estimated_tokens = text_bytes / BYTES_PER_WORD * sketched_percent / 100
        return cls(
            width,
            percent,
            sketched_percent,
            CountMinSketch.sized(spark, estimated_tokens, 1, _COUNTERS_PER_TOKEN),
        )

    def measure(self, texts: DataFrame) -> DataFrame:
        """Replace each text with its shingle set's ``size``, ``digest`` and sketch ``cells``."""
        return map_batches(
            texts.select("doc", "doc_id", "text_hash", "text"),
            self._measure,
            "doc long, doc_id long, text_hash long, size long, digest binary, cells binary",
        )

    def hopeful(self, distinct_sets: DataFrame) -> DataFrame:
        """Return the ``doc`` and ``size`` of the sets that may have a match.

        ``distinct_sets`` is the output of :meth:`measure` with identical sets deduplicated.
        """
        blocks = DocumentBlocks(
            distinct_sets.select("doc", "size", "cells"), self.sketch.shards
        )
        estimates = self.sketch.merged(
            blocks, lambda block: delta_decode(block["cells"])[0]
        )
        return blocks.map(self._not_out, "doc long, size long", estimates)

    def _measure(self, batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, size=BYTES_PER_BATCH):
            tokens, offsets = shingle_sets(batch["text"], self.width)
            sets = (tokens[start:end] for start, end in pairwise(offsets.tolist()))
            digests = [
                hashlib.blake2b(token_set, digest_size=16).digest()
                for token_set in sets
            ]
            sketched_idx = np.flatnonzero(
                hash_range_ids(tokens, 100) < self.sketched_percent
            )
            (cells,) = self.sketch.cells(tokens[sketched_idx])
            cell_offsets = sketched_idx.searchsorted(offsets)
            yield (
                batch.drop_columns("text")
                .append_column("size", pa.array(np.diff(offsets)))
                .append_column("digest", pa.array(digests))
                .append_column(
                    "cells",
                    delta_encode(sort_segments(cells, cell_offsets), cell_offsets),
                )
            )

    def _not_out(self, block: pa.RecordBatch, estimates: pa.Table) -> pa.Table:
        (cells, offsets), sizes = delta_decode(block["cells"]), block["size"].to_numpy()
        unique_counts = np.diff(
            sizes_to_offsets(~is_estimated_duplicate(cells[None], estimates))[offsets]
        )
        is_candidate = passes_overlap_filter(sizes - unique_counts, sizes, self.percent)
        return pa.table(block.select(["doc", "size"]).filter(is_candidate))


def passes_overlap_filter(
    max_shared: np.ndarray, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether sets with at most ``max_shared`` shared tokens can reach the threshold."""
    return (max_shared > 0) & (100 * max_shared >= percent * sizes)
