"""Time-respecting reachability over a contact graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, equal_null, greatest, lit

from wardlens.functions.records import explode_structs, make_struct
from wardlens.operators.joins import MAX_BROADCAST_ROWS, join_on, union_all
from wardlens.sources.folders import RollingCheckpoint


def earliest_arrivals(contacts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the earliest time each ``node`` is ``reached`` from ``seeds``, moving forward in time.

    A contact is an undirected edge that is active from ``start`` (inclusive) to ``end``
    (exclusive). Each iteration expands only the frontier, the nodes whose arrival time improved in
    the previous iteration, and the loop ends when the frontier is empty.
    """
    a, b = col("a"), col("b")
    contacts_checkpoint = RollingCheckpoint()
    nodes_checkpoint = RollingCheckpoint()
    directed_edges = explode_structs(
        make_struct(node=a, other=b), make_struct(node=b, other=a)
    )
    contacts = contacts_checkpoint.store(
        contacts.select(directed_edges, "start", "end")
    )
    is_improved = ~equal_null(F.min("known"), F.min("reached"))
    aggregates = F.min("reached").alias("reached"), is_improved.alias("improved")

    nodes = seeds.select("node", "reached", lit(True).alias("improved"))
    while frontier_size := (frontier := nodes.filter("improved")).count():
        if frontier_size <= MAX_BROADCAST_ROWS:
            frontier = broadcast(frontier)
        candidates = _offers(contacts, frontier)
        known = nodes.withColumn("known", col("reached"))
        nodes = nodes_checkpoint.store(
            union_all([known, candidates]).groupBy("node").agg(*aggregates)
        )
    contacts_checkpoint.discard()
    return nodes.drop("improved")


def _offers(contacts: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return candidate arrival times for the neighbours of the ``frontier`` nodes."""
    traversable = join_on(
        contacts, frontier, ["node"], where=col("reached") < col("end")
    )
    return traversable.select("other", greatest("reached", "start")).toDF(
        "node", "reached"
    )
