"""A minimal perfect hash function for one shard of digests (Limasset et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardlens.llm.arrays import splitmix64

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` known keys to the slots ``0 .. n - 1``, using about 3.3 bits per key.

    Each level is a bit array. A key that hashes to a bit without a collision sets it, and colliding
    keys fall through to the next level. A key's slot is the rank of its bit, i.e. the number of set
    bits before it. Keys are rows of 64-bit words.
    """

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            size = 64 + _BITS_PER_KEY * len(keys)
            positions = _bit_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            if not levels[-1].any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("keys must be distinct")
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels)).tobytes() if levels else b""
        return cls([len(level) for level in levels], bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to -1 or to the slot of a known key."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        rank = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _bit_positions(keys[unresolved], level, size)
            is_set = bits[positions]
            slots[unresolved[is_set]] = rank[positions[is_set]]
            unresolved = unresolved[~is_set]
            level_offset = level_offset + size
        return slots


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = splitmix64(np.full(len(keys), level + 1))
    for word in keys.T:
        hashes = splitmix64(hashes ^ word)
    return (hashes % np.uint64(size)).astype(np.int64)
