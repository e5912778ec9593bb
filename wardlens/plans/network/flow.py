"""Location centrality in the staff movement graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.graphs.ranking import page_rank
from wardlens.plans.presence.movement import staff_moves
from wardlens.sources.folders import materialize
from wardlens.sources.warehouse import WarehouseSource


def location_flow_rank(
    spark: SparkSession, source: WarehouseSource, *, damping: float = 0.85
) -> DataFrame:
    """Compute each location's PageRank over staff moves, to help place supplies and stations."""
    moves = staff_moves(spark, source).select(
        "from_location", "to_location", "move_count"
    )
    ranks = page_rank(materialize(moves.toDF("a", "b", "weight")), damping)
    return ranks.withColumnRenamed("node", "location_key")
