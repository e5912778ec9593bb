"""Edge transformations shared by the graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.functions.records import explode_structs, make_struct
from wardlens.operators.joins import join_on


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each weighted edge in both directions."""
    a, b = col("a"), col("b")
    return edges.select(
        explode_structs(make_struct(a=a, b=b), make_struct(a=b, b=a)), "weight"
    )


def remove_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges whose endpoints differ."""
    return edges.filter(col("a") != col("b"))


def with_endpoint_values(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a node ``column`` to both endpoints as ``a_<column>`` and ``b_<column>``; null if unmatched."""
    for endpoint in "ab":
        node_values = nodes.select("node", column).toDF(
            endpoint, f"{endpoint}_{column}"
        )
        edges = join_on(edges, node_values, [endpoint], "left")
    return edges
