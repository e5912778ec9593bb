"""Exact nearest-neighbour search over a codebook, using a cache of grid cells.

The space is partitioned into grid cells. An entry is *dominated* in a cell if its minimum distance
to the cell exceeds the maximum distance of another entry, so it cannot be nearest, or tie, for any
point in that cell. The remaining candidates are cached per cell, and exact distances are computed
only for them.
"""

from __future__ import annotations

import math

import numpy as np

# With 256 entries, a full cache takes about 15 MB.
MAX_CELLS = 32_768

# Limits the size of intermediate arrays per chunk, even if no entry is pruned.
_VALUES_PER_CHUNK = 8_192

# The default cell size is the median per-dimension distance between neighbouring entries divided
# by this value.
_CELLS_PER_GAP = 3


class GridCellCache:
    """Nearest-neighbour index over integer ``entries`` (one per row), with work counters.

    The cache is cleared when it could exceed ``max_cells``. ``side`` and ``max_cells`` affect only
    performance, never the result.
    """

    def __init__(
        self, entries: np.ndarray, side: int | None = None, max_cells: int = MAX_CELLS
    ) -> None:
        self.entries = entries
        self.side = side or _estimate_cell_size(entries)
        self.cells_bounded = self.distances_measured = 0
        self._slots: dict[bytes, int] = {}
        self._contenders = np.empty((max_cells, len(entries)), bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry (lowest index on ties) and its squared distance."""
        indices, distances = np.empty((2, len(points)), np.int64)
        chunk_size = min(
            len(self._contenders), max(1, _VALUES_PER_CHUNK // points.shape[1])
        )
        for start in range(0, len(points), chunk_size):
            chunk = slice(start, start + chunk_size)
            indices[chunk], distances[chunk] = self._search(points[chunk])
        return indices, distances

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self._check_range(points)
        point_idx, entry_idx, offsets = _mask_to_pairs(
            self._contenders[self._look_up(points // self.side)]
        )
        distances = _squared_norms(
            points.take(point_idx, axis=0) - self.entries.take(entry_idx, axis=0)
        )
        self.distances_measured += len(distances)

        min_distances = np.minimum.reduceat(distances, offsets)
        nearest_idx = np.where(
            distances == min_distances[point_idx], entry_idx, len(self.entries)
        )
        return np.minimum.reduceat(nearest_idx, offsets), min_distances

    def _look_up(self, cells: np.ndarray) -> np.ndarray:
        """Return the cache slot of each cell, computing its candidates on a cache miss."""
        slots = self._slots
        if len(slots) + len(cells) > len(self._contenders):
            slots.clear()
        n_cached = len(slots)
        slot_ids = np.array(
            [slots.setdefault(cell.tobytes(), len(slots)) for cell in cells]
        )
        new_cells = np.empty((len(slots) - n_cached, cells.shape[1]), np.int64)
        new_cells[slot_ids[slot_ids >= n_cached] - n_cached] = cells[
            slot_ids >= n_cached
        ]
        self._contenders[n_cached : len(slots)] = self.not_dominated(new_cells)
        self.cells_bounded += len(new_cells)
        return slot_ids

    def not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """Return a mask of the entries that can be nearest to a point in each of the ``cells``."""
        corners = self.side * cells
        candidates = self._near_centre(corners)
        cell_idx, entry_idx, offsets = _mask_to_pairs(candidates)
        corner_delta = corners.take(cell_idx, axis=0) - self.entries.take(
            entry_idx, axis=0
        )
        max_delta = np.maximum(-corner_delta, corner_delta + (self.side - 1))
        min_delta = np.maximum(max_delta - (self.side - 1), 0)
        candidates[cell_idx, entry_idx] = (
            _squared_norms(min_delta)
            <= np.minimum.reduceat(_squared_norms(max_delta), offsets)[cell_idx]
        )
        return candidates

    def _near_centre(self, corners: np.ndarray) -> np.ndarray:
        """Return a mask of the entries within one diagonal of being nearest to each cell centre.

        All other entries are dominated, so one matrix product serves as a prefilter. Floating-point
        error can only add candidates, never drop them.
        """
        origin, n_dims = self.entries[0], corners.shape[1]
        centres = corners - origin + (self.side - 1) / 2
        entries = (self.entries - origin).astype(float)
        centre_sq_norms = _squared_norms(centres)
        entry_sq_norms = _squared_norms(entries)
        partial_distances = centres @ (-2 * entries.T)
        partial_distances += entry_sq_norms
        diagonal = (self.side - 1) * math.sqrt(n_dims)
        tolerance = (
            16
            * (n_dims + 2)
            * np.finfo(float).eps
            * (centre_sq_norms + entry_sq_norms.max() + diagonal**2)
        )
        radius = (
            np.sqrt(partial_distances.min(axis=1) + centre_sq_norms + tolerance)
            + diagonal
        )
        return partial_distances <= (radius**2 - centre_sq_norms + tolerance)[:, None]

    def _check_range(self, points: np.ndarray) -> None:
        extrema = [
            int(value)
            for vectors in (points, self.entries)
            for value in (vectors.min(), vectors.max())
        ]
        if points.shape[1] * (max(extrema) - min(extrema) + self.side) ** 2 >= 2**63:
            raise OverflowError(
                "squared distances between these vectors do not fit into 64 bits"
            )


def _mask_to_pairs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and column indices of the true values, and each row's start offset."""
    row_idx, col_idx = np.divmod(np.flatnonzero(mask), mask.shape[1])
    return row_idx, col_idx, np.searchsorted(row_idx, np.arange(len(mask)))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _estimate_cell_size(entries: np.ndarray) -> int:
    distinct = np.unique(entries - entries[:1], axis=0).astype(float)
    if len(distinct) < 2:
        return 1
    neighbour_distances = [
        np.partition(((distinct - entry) ** 2).mean(axis=1), 1)[1] for entry in distinct
    ]
    return math.ceil(math.sqrt(np.median(neighbour_distances)) / _CELLS_PER_GAP)
