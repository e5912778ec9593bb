"""Connected components and community detection."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from wardlens.operators.graphs.edges import (
    symmetrize_edges,
    with_endpoint_values,
    remove_self_loops,
)
from wardlens.operators.graphs.tasks import (
    EDGES_PER_CHUNK,
    LEADER_SCHEMA,
    find_local_leaders,
)
from wardlens.operators.joins import join_on
from wardlens.sources.folders import RollingCheckpoint


def connected_components(
    edges: DataFrame, into: RollingCheckpoint | None = None
) -> DataFrame:
    """Label each ``node`` that has an edge to another with a representative node of its ``component``.

    Each pass hashes every node to a pseudorandom rank, merges it into the lowest-ranked node
    reachable through one task's edges, and contracts the graph. Random ranks shrink the graph by a
    constant factor per pass, so even a long chain needs only a logarithmic number of passes
    (Bögeholz et al., "In-database Connected Component Analysis", 2020). Only the result
    remains on disk; iterative callers can pass ``into`` as the checkpoint to write it to.
    """
    min_rank_leader = F.min(struct("lot", "leader"))["leader"].alias("component")
    endpoint_cols = "a_component", "b_component"
    edges_checkpoint, passes = RollingCheckpoint(), []
    edges = edges_checkpoint.store(remove_self_loops(edges.select("a", "b")))
    while num_edges := edges.count():
        rank_cols = {
            f"{endpoint}_lot": xxhash64(lit(len(passes)), endpoint) for endpoint in "ab"
        }
        # Larger partitions let each task merge more nodes per pass.
        coalesced_edges = edges.coalesce(math.ceil(num_edges / EDGES_PER_CHUNK))
        local_leaders = coalesced_edges.withColumns(rank_cols).mapInArrow(
            find_local_leaders, LEADER_SCHEMA
        )
        checkpoint = into if into and not passes else RollingCheckpoint()
        mapping = checkpoint.store(local_leaders.groupBy("node").agg(min_rank_leader))
        passes.append((checkpoint, mapping))
        if num_edges <= EDGES_PER_CHUNK:
            break
        edges = with_endpoint_values(edges, mapping, "component")
        edges = edges.select(
            least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b")
        )
        edges = edges_checkpoint.store(remove_self_loops(edges).distinct())
    edges_checkpoint.discard()

    if not passes:
        return edges.sparkSession.createDataFrame([], "node long, component long")
    labels_checkpoint, labels = passes.pop()
    for checkpoint, mapping in reversed(passes):
        labels = checkpoint.store(_relabel(mapping, labels, "component"))
        labels_checkpoint.discard()
        labels_checkpoint = checkpoint
    return labels


def detect_communities(edges: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Assign a ``community`` to each ``node`` of an undirected graph with a ``weight`` per edge.

    Uses affinity clustering (Bateni et al., 2017). At each level, every cluster merges with its
    nearest neighbour, so a node weakly connected to many clusters joins one without bridging them.
    An edge is eligible only if its weight exceeds that expected by chance, so that merging increases
    modularity. After the first level it must also carry at least ``min_share`` of the smaller of the
    two clusters' total weights. Merging stops when no eligible edges remain.
    """
    weight = col("weight")
    a_total = col("a_total")
    b_total = col("b_total")
    nearest_neighbour = F.max(struct(weight / sqrt(a_total * b_total), "b"))["b"].alias(
        "b"
    )

    cluster_edges = symmetrize_edges(edges.withColumn("weight", weight.cast("double")))
    labels = cluster_edges.select("a", "a").toDF("node", "community").distinct()
    (total_weight,) = cluster_edges.agg(F.sum(weight)).first()
    labels_checkpoint = RollingCheckpoint()
    edges_checkpoint = RollingCheckpoint()
    labels = labels_checkpoint.store(labels)
    for level in count():
        degrees = cluster_edges.groupBy("a").agg(F.sum(weight)).toDF("node", "total")
        eligible_edges = with_endpoint_values(
            remove_self_loops(cluster_edges), degrees, "total"
        ).filter(
            (weight > a_total * b_total / lit(total_weight))
            & (weight >= (min_share if level else 0) * least(a_total, b_total))
        )
        mapping_checkpoint = RollingCheckpoint()
        mapping = connected_components(
            eligible_edges.groupBy("a").agg(nearest_neighbour), into=mapping_checkpoint
        )
        if mapping.isEmpty():
            edges_checkpoint.discard()
            return labels
        labels = labels_checkpoint.store(_relabel(labels, mapping, "community"))
        cluster_edges = _relabel(_relabel(cluster_edges, mapping, "a"), mapping, "b")
        cluster_edges = edges_checkpoint.store(
            cluster_edges.groupBy("a", "b").agg(F.sum(weight).alias("weight"))
        )
        mapping_checkpoint.discard()


def _relabel(rows: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, keeping unmatched nodes."""
    joined = join_on(rows, mapping.toDF(column, "_merged"), [column], "left")
    return joined.withColumn(column, coalesce("_merged", column)).drop("_merged")
