"""Vectorized NumPy and Arrow helpers for processing batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Lookup table for :func:`split_byte_runs`: a word is a run of bytes other than ASCII whitespace.
IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

_VARINT_THRESHOLDS = 2 ** np.arange(7, 63, 7)

# Approximate chunk size for delta encoding, chosen so intermediate arrays fit in the CPU cache.
_DELTAS_PER_CHUNK = 2**15


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the string or binary ``values`` and their offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_numbers(
    values: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the binary ``values`` as a flat ``dtype`` array and their element offsets."""
    data, offsets = flatten_bytes(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the segments of ``data`` between consecutive ``offsets``."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * data.itemsize).cast(
        pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_at_mask(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each ``is_start`` byte; return the parts and per-text offsets into them."""
    is_start = np.append(is_start, True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return to_binary_array(data, starts), np.searchsorted(starts, offsets)


def split_byte_runs(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Like :func:`split_at_mask`, but split into runs of one byte class and drop class 0."""
    data, offsets = flatten_bytes(texts)
    classes = np.frombuffer(
        data.tobytes().translate(class_table.astype(np.uint8).tobytes()), np.uint8
    )
    is_start = np.ones(len(classes), bool)
    is_start[1:] = classes[1:] != classes[:-1]
    parts, part_offsets = split_at_mask(data, offsets, is_start)
    is_word = classes[flatten_bytes(parts)[1][:-1]] > 0
    return parts.filter(is_word), sizes_to_offsets(is_word)[part_offsets]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given ``sizes``."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal ``values``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each ascending segment of non-negative integers as a binary value of varint deltas."""
    return pa.concat_arrays(
        _delta_encode_chunk(
            values[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        for start, end in _chunk_ranges(offsets)
    )


def delta_decode(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`delta_encode` into values and segment offsets."""
    data, offsets = flatten_bytes(encoded)
    chunks = [
        _delta_decode_chunk(
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        for start, end in _chunk_ranges(offsets)
    ]
    values, sizes = map(np.concatenate, zip(*chunks))
    return values, sizes_to_offsets(sizes)


def _chunk_ranges(offsets: np.ndarray) -> list[tuple[int, int]]:
    return list(pairwise(run_offsets(offsets[:-1] // _DELTAS_PER_CHUNK).tolist())) or [
        (0, 0)
    ]


def _delta_encode_chunk(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    deltas = np.diff(values, prepend=0)
    segment_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[segment_starts] = values[segment_starts]
    varint_sizes = 1 + np.searchsorted(_VARINT_THRESHOLDS, deltas, side="right")
    varint_offsets = sizes_to_offsets(varint_sizes)
    data = (np.repeat(deltas, varint_sizes) >> 7 * places(varint_offsets)).astype(
        np.uint8
    ) & 127
    data[varint_offsets[1:] - 1] |= 128
    return to_binary_array(data, varint_offsets[offsets])


def _delta_decode_chunk(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    varint_offsets = np.append(0, np.flatnonzero(data > 127) + 1)
    prefix_sums = sizes_to_offsets(
        (data & 127).astype(np.int64) << 7 * places(varint_offsets)
    )
    sizes = np.diff(np.searchsorted(varint_offsets, offsets))
    return (
        prefix_sums[varint_offsets[1:]] - np.repeat(prefix_sums[offsets[:-1]], sizes),
        sizes,
    )


def filter_and_delta_encode(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.Array:
    """Filter each segment by ``mask`` and encode the result with :func:`delta_encode`."""
    indices = np.flatnonzero(mask)
    return delta_encode(values[indices], np.searchsorted(indices, offsets))


def hash_range_ids(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Assign each unsigned 64-bit hash to one of ``num_ranges`` equal-width ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)).astype(
        np.int32
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value, computed once per distinct value."""
    encoded = values.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
