"""Exact substring deduplication: remove every passage repeated in the corpus (Lee et al., 2022).

A *window* is a run of consecutive words. Nearly all windows are unique, and grouping them would
shuffle many times the corpus size. Instead, texts are partitioned into blocks once and read in
three passes:

1. Each block counts its windows in a count-min sketch, and the sketches are merged.
2. Only windows with a merged estimate of two are grouped, by a 128-bit digest of their words. The
   sketch never underestimates, so no duplicate is missed, and grouping removes false positives.
3. Each block removes the words covered by its duplicate windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlens.llm.arrays import (
    IS_WORD_BYTE,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    split_at_mask,
    split_byte_runs,
    hash_range_ids,
    hash_values,
    filter_and_delta_encode,
    flatten_numbers,
    segment_ids,
    delta_encode,
    run_offsets,
    delta_decode,
)
from wardlens.llm.blocks import BYTES_PER_WORD, DocumentBlocks, build_routing_table
from wardlens.llm.count_min import CountMinSketch, is_estimated_duplicate
from wardlens.llm.documents import with_doc_keys
from wardlens.llm.tasks import rebatch_by_size

# Must be odd so that its powers are invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15

# A block's texts are processed in batches of this size to keep intermediate arrays small.
_BYTES_PER_BATCH = 2**20

_DIGEST_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8")])
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "spans array<struct<start: long, end: long>>"
)


def remove_repeated_spans(
    docs: DataFrame, width: int = 35, depth: int = 2, counters_per_window: float = 16
) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text``, ``n_words``, ``n_removed`` and ``spans``.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing
    whitespace are removed if it lies in a window of ``width`` words that also occurs elsewhere, in
    the same text or another. All occurrences are removed, and duplicates are detected on the
    original input only. ``spans`` lists the removed words as 0-based ``[start, end)`` ranges.
    ``depth`` and ``counters_per_window`` size the sketch; they affect cost but never the result.

    Null text is treated as empty, texts shorter than ``width`` words are unchanged, and long texts
    are not truncated. Rows with a null or duplicate id are separate documents, so copies of a row
    count as duplicates of each other. Other columns are ignored. Empty input gives empty output.
    """
    if width < 1 or depth < 1:
        raise ValueError("width and depth must be at least 1")
    texts, total_bytes = with_doc_keys(docs)
    sketch = CountMinSketch.sized(
        docs.sparkSession, total_bytes / BYTES_PER_WORD, depth, counters_per_window
    )
    blocks = DocumentBlocks(texts, sketch.shards)

    estimates = sketch.merged(
        blocks, lambda block: _sketch_cells(sketch, _iter_windows(block, width))
    )
    candidates = blocks.map(
        partial(_emit_candidates, sketch, width),
        "shard int, block int, digests binary, places binary, settled binary",
        estimates,
    )
    repeats = blocks.answer(
        candidates, _verify_candidates, "block int, places binary, settled binary"
    )
    return blocks.map(partial(_remove_repeats, width), _RESULT_SCHEMA, repeats)


class _WordWindows:
    """Sliding word windows over a batch of texts. ``places`` holds each window's first word index."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        self._words, offsets = split_byte_runs(texts, IS_WORD_BYTE)
        self._width, self.n_words = width, len(self._words)
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        self.places = np.flatnonzero(np.arange(self.n_words) + width <= text_ends)

    def hashes(self) -> np.ndarray:
        """Return each window's polynomial rolling hash, computed from two prefix sums."""
        prefix_sums = np.zeros(len(self._words) + 1, np.uint64)
        np.cumsum(
            hash_values(self._words) * self._powers(_HASH_BASE), out=prefix_sums[1:]
        )
        window_sums = prefix_sums[self.places + self._width] - prefix_sums[self.places]
        return window_sums * self._powers(pow(_HASH_BASE, -1, 2**64))[self.places]

    def digests(self, positions: np.ndarray) -> np.ndarray:
        """Return the BLAKE2 digest of the words in each window starting at ``positions``."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(self._words, b"", b" ")
        )
        text = data.tobytes()
        byte_ranges = zip(
            memoryview(offsets[positions]), memoryview(offsets[positions + self._width])
        )
        digests = (
            blake2b(text[start:end], digest_size=_DIGEST_DTYPE.itemsize).digest()
            for start, end in byte_ranges
        )
        return np.fromiter(digests, f"S{_DIGEST_DTYPE.itemsize}", len(positions)).view(
            _DIGEST_DTYPE
        )

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self._words), base, np.uint64))


def _iter_windows(block: pa.RecordBatch, width: int) -> Iterator[_WordWindows]:
    for batch in rebatch_by_size([block], size=_BYTES_PER_BATCH):
        yield _WordWindows(batch["text"], width)


def _sketch_cells(
    sketch: CountMinSketch, window_batches: Iterable[_WordWindows]
) -> np.ndarray:
    return np.hstack([sketch.cells(windows.hashes()) for windows in window_batches])


def _find_candidates(
    sketch: CountMinSketch, window_batches: list[_WordWindows], estimates: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the block-relative positions and digests of the windows estimated to be duplicates."""
    is_candidate = is_estimated_duplicate(
        _sketch_cells(sketch, window_batches), estimates
    )
    word_offset = 0
    for windows in window_batches:
        batch_mask, is_candidate = np.split(is_candidate, [len(windows.places)])
        yield word_offset + windows.places[batch_mask], windows.digests(
            windows.places[batch_mask]
        )
        word_offset += windows.n_words


def _emit_candidates(
    sketch: CountMinSketch, width: int, block: pa.RecordBatch, estimates: pa.Table
) -> pa.Table:
    """Route each distinct candidate window to its shard for verification."""
    window_batches = list(_iter_windows(block, width))
    positions, digests = map(
        np.concatenate, zip(*_find_candidates(sketch, window_batches, estimates))
    )
    first_indices, is_repeated = _group_digests(digests)
    shards = hash_range_ids(digests["high"][first_indices], sketch.shards)
    routing_table, offsets = build_routing_table(block, shards)
    request_indices = first_indices[np.lexsort([first_indices, shards])]

    # Duplicates within the block need no verification. Spread them evenly over the output rows
    # and pass them through to the final pass.
    duplicate_offsets = np.linspace(0, is_repeated.sum(), len(offsets)).astype(np.int64)
    return (
        routing_table.append_column(
            "digests", to_binary_array(digests[request_indices], offsets)
        )
        .append_column("places", delta_encode(positions[request_indices], offsets))
        .append_column(
            "settled", delta_encode(positions[is_repeated], duplicate_offsets)
        )
    )


def _verify_candidates(suspects: pa.Table) -> pa.Table:
    _, is_repeated = _group_digests(
        flatten_numbers(suspects["digests"], _DIGEST_DTYPE)[0]
    )
    confirmed_positions = filter_and_delta_encode(
        *delta_decode(suspects["places"]), is_repeated
    )
    return suspects.select(["block", "settled"]).append_column(
        "places", confirmed_positions
    )


def _group_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct digest, sorted by digest, and a duplicate mask."""
    order = np.lexsort([digests["low"], digests["high"]])
    offsets = run_offsets(digests[order])
    is_repeated = np.empty(len(digests), bool)
    is_repeated[order] = np.repeat(np.diff(offsets) > 1, np.diff(offsets))
    return order[offsets[:-1]], is_repeated


def _remove_repeats(width: int, block: pa.RecordBatch, repeats: pa.Table) -> pa.Table:
    positions = np.concatenate(
        [delta_decode(repeats[name])[0] for name in ("places", "settled")]
    )
    results = []
    for batch in rebatch_by_size([block], size=_BYTES_PER_BATCH):
        results.append(_remove_windows(batch, positions, width))
        positions -= results[-1]["n_words"].sum().as_py()
    return pa.Table.from_batches(results)


def _remove_windows(
    batch: pa.RecordBatch, positions: np.ndarray, width: int
) -> pa.RecordBatch:
    """Remove the windows starting at ``positions``, ignoring positions outside ``batch``."""
    data, text_offsets = flatten_bytes(batch["text"])
    in_word = IS_WORD_BYTE[data]
    # A segment is a word plus its trailing whitespace, or the leading whitespace of a text.
    segments, segment_offsets = split_at_mask(
        data, text_offsets, in_word & ~np.roll(in_word, 1)
    )
    is_word = in_word[flatten_bytes(segments)[1][:-1]]
    word_offsets = sizes_to_offsets(is_word)[segment_offsets]

    window_ends = np.zeros(word_offsets[-1], np.int64)
    positions = positions[(positions >= 0) & (positions < len(window_ends))]
    window_ends[positions] = positions + width
    is_removed = np.maximum.accumulate(window_ends) > np.arange(len(window_ends))

    keep_mask = np.ones(len(segments), bool)
    keep_mask[is_word] = ~is_removed
    output_data, output_offsets = flatten_bytes(segments.filter(keep_mask))
    texts = to_binary_array(
        output_data, output_offsets[sizes_to_offsets(keep_mask)[segment_offsets]]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": texts.view(pa.string()),
            "n_words": np.diff(word_offsets),
            "n_removed": np.diff(sizes_to_offsets(is_removed)[word_offsets]),
            "spans": _build_removed_spans(is_removed, word_offsets),
        }
    )


def _build_removed_spans(
    is_removed: np.ndarray, word_offsets: np.ndarray
) -> pa.ListArray:
    word_indices = np.flatnonzero(is_removed)
    doc_indices = segment_ids(word_offsets)[word_indices]
    span_offsets = run_offsets(
        word_indices - np.arange(len(word_indices)) + doc_indices
    )
    doc_indices = doc_indices[span_offsets[:-1]]
    starts = word_indices[span_offsets[:-1]] - word_offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(span_offsets)], ["start", "end"]
    )
    list_offsets = np.searchsorted(doc_indices, np.arange(len(word_offsets)))
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)
