"""Partition-local graph computations that run on executors between shuffles."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

LEADER_SCHEMA = "node long, leader long, lot long"

# Bounds task memory. Any subset of the edges gives valid results, which later iterations merge.
EDGES_PER_CHUNK = 1_000_000

_Columns = dict[str, np.ndarray]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-``lot`` node in its connected component, per chunk of edges."""
    for edges in _iter_edge_chunks(batches):
        nodes, source, target = _build_symmetric_edge_index(edges)
        priorities = _get_node_values(edges, "lot", source, len(nodes))
        priority_order = np.argsort(priorities, kind="stable")
        rank = np.argsort(priority_order)
        source, target = rank[source], rank[target]
        parent = np.arange(len(nodes))
        while (parent[source] != parent[target]).any():
            np.minimum.at(parent, parent[target], parent[source])
            while (parent[parent] != parent).any():
                parent = parent[parent]
        leader_idx = priority_order[parent[rank]]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[leader_idx], "lot": priorities[leader_idx]}
        )


def _iter_edge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Columns]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= EDGES_PER_CHUNK:
            yield _to_numpy_columns(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield _to_numpy_columns(buffer)


def _to_numpy_columns(batches: list[pa.RecordBatch]) -> _Columns:
    table = pa.Table.from_batches(batches)
    return {name: table[name].to_numpy() for name in table.column_names}


def _build_symmetric_edge_index(
    edges: _Columns,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct nodes, and source and target indices for each edge in both directions."""
    nodes, source = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    return nodes, source, np.roll(source, len(edges["a"]))


def _get_node_values(
    edges: _Columns, attribute: str, source: np.ndarray, num_nodes: int
) -> np.ndarray:
    values = np.empty(num_nodes, dtype=np.int64)
    values[source] = np.concatenate([edges[f"a_{attribute}"], edges[f"b_{attribute}"]])
    return values
