"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, isnull, lit, when

from wardlens.operators.joins import join_on, union_all, with_group_aggregates
from wardlens.sources.folders import RollingCheckpoint

_ITERATIONS_PER_PASS = 7


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each ``node``'s ``score`` over edges from ``a`` to ``b`` with a ``weight``; scores sum to 1.

    Iterates ``x = 1 + damping * inflow(x)``. Normalising the fixed point to sum to 1 also accounts for
    teleportation from dangling nodes, so no iteration needs a global total. The convergence test
    relies on this bound: if an iteration's changes to all ``x`` lie within ``e`` of each other,
    every score has a relative error of at most about ``e``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    links_checkpoint = RollingCheckpoint()
    ranks_checkpoint = RollingCheckpoint()
    links = links_checkpoint.store(_build_transition_weights(edges, damping))
    x, is_placeholder = col("x"), isnull("share")
    inflow = F.sum(when(is_placeholder, 0.0).otherwise(col("share") * x))
    update_aggs = (1 + inflow).alias("x"), (
        1 + inflow - F.max(when(is_placeholder, x))
    ).alias("change")
    convergence_aggs = F.max("change") - F.min("change"), avg("change"), F.sum(x)

    ranks = links.filter(is_placeholder).select("a", lit(1 / (1 - damping)).alias("x"))
    while True:
        for _ in range(_ITERATIONS_PER_PASS):
            ranks = (
                join_on(links, ranks, ["a"])
                .groupBy("b")
                .agg(*update_aggs)
                .withColumnRenamed("b", "a")
            )
        ranks = ranks_checkpoint.store(ranks)
        change_range, mean_change, total = ranks.agg(*convergence_aggs).first()
        if change_range is None or change_range <= tolerance * (
            1 - abs(mean_change) - change_range
        ):
            links_checkpoint.discard()
            return ranks.select("a", x / lit(total)).toDF("node", "score")
        # The total converges slowest, so rescale the ranks directly to its fixed point.
        ranks = ranks.withColumn("x", x / (1 - mean_change))


def _build_transition_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability (``share``) from ``a`` to ``b``.

    Each node also gets a placeholder self-loop with a null share, so that nodes without incoming
    edges are retained.
    """
    transitions = with_group_aggregates(edges, ["a"], F.sum("weight").alias("total"))
    transitions = transitions.select(
        "a", "b", (damping * col("weight") / col("total")).alias("share")
    )
    nodes = edges.select(explode(array("a", "b")).alias("a")).distinct()
    return union_all([transitions, nodes.withColumn("b", col("a"))])
