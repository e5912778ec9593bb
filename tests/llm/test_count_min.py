from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from wardlens.llm.arrays import sizes_to_offsets, delta_encode, delta_decode
from wardlens.llm.count_min import CountMinSketch, merge, is_estimated_duplicate


def estimate_duplicates(sketch, blocks):
    """Return, for each block, a mask of the keys that the merged sketch flags as duplicates."""
    cells_by_block = [sketch.cells(np.array(keys, np.uint64)) for keys in blocks]
    partial_sketches = pa.concat_tables(
        sketch.sketch(pa.record_batch({"block": [block_id]}), cells)
        for block_id, cells in enumerate(cells_by_block)
    )
    merged = pa.concat_tables(
        merge(partial_sketches.filter(pc.field("shard") == shard))
        for shard in range(sketch.shards)
    )
    return [
        is_estimated_duplicate(
            cells, merged.filter(pc.field("block") == block_id)
        ).tolist()
        for block_id, cells in enumerate(cells_by_block)
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1)).map(sorted)))
def test_delta_encoding_round_trips(segments):
    values = np.array([value for segment in segments for value in segment], np.int64)
    offsets = sizes_to_offsets(
        np.array([len(segment) for segment in segments], np.int64)
    )
    decoded_values, decoded_offsets = delta_decode(delta_encode(values, offsets))
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@settings(deadline=None, max_examples=50)
@given(st.lists(st.lists(st.integers(0, 60), max_size=25), min_size=1, max_size=4))
def test_merged_sketches_match_single_counter_table(blocks):
    sketch = CountMinSketch(shards=3, depth=2, width=12)
    keys = [key for block in blocks for key in block]
    cells_by_key = dict(zip(keys, sketch.cells(np.array(keys, np.uint64)).T.tolist()))
    counters = Counter(cell for key in keys for cell in cells_by_key[key])
    estimates = {
        key: min(counters[cell] for cell in cells)
        for key, cells in cells_by_key.items()
    }
    assert all(estimates[key] >= count for key, count in Counter(keys).items())
    assert estimate_duplicates(sketch, blocks) == [
        [estimates[k] > 1 for k in block] for block in blocks
    ]


def test_false_positive_rate_is_low():
    blocks = np.arange(40_000).reshape(4, -1)
    assert (
        0
        < np.mean(estimate_duplicates(CountMinSketch(4, 2, 160_000), blocks))
        < 2 / 16**2
    )
