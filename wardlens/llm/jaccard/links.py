"""Verify sets that share a signature without enumerating all candidate pairs.

Only connected components are needed, so pairs that are already connected can be skipped. Each pass
compares the sets of a signature with one pivot, which connects a group of near-duplicates in linear
time. Once pivot passes are no longer cost-effective, all remaining cross-component pairs are
verified.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from wardlens.operators.graphs.groups import connected_components
from wardlens.operators.joins import broadcast_if_small, join_on
from wardlens.sources.folders import RollingCheckpoint, materialize

# Pivot passes continue while there are more than _FEW_PAIRS_PER_POSTING pairs per index posting and
# the last pass left at most a _SLOW_PROGRESS fraction of the pairs. Both affect only performance,
# not the result.
_FEW_PAIRS_PER_POSTING = 16
_SLOW_PROGRESS = 0.8

# The final pass partitions each signature's sets into blocks of about this size.
_BLOCK = 500

_POSTING = ["signature", "doc", "size", "limit"]


def find_similar_components(
    sets: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Return a ``component`` label for each ``doc`` at least ``percent`` similar to another."""
    checkpoint = RollingCheckpoint()
    postings = checkpoint.store(postings).withColumn("component", col("doc"))
    pair_threshold = _FEW_PAIRS_PER_POSTING * postings.count()
    edges, prev_n_pairs = None, float("inf")
    for iteration in count():
        with_pivots = checkpoint.store(_with_pivots(postings, iteration))
        new_edges = _verified(
            _distinct_pairs(with_pivots.filter(_is_candidate_pair("pivot")), "pivot"),
            sets,
            percent,
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        labels = _label_components(edges)

        non_pivots = with_pivots.filter("doc != pivot.doc AND sets > 2").select(
            *_POSTING
        )
        postings = checkpoint.store(_unresolved_postings(non_pivots, labels))
        (n_pairs,) = postings.agg(F.sum("outsiders")).first()
        if not n_pairs:
            break
        if n_pairs <= pair_threshold or n_pairs > _SLOW_PROGRESS * prev_n_pairs:
            labels = _label_components(
                edges.union(_verified(_cross_component_pairs(postings), sets, percent))
            )
            break
        prev_n_pairs = n_pairs
    checkpoint.discard()
    return labels


def _label_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("node", "doc")


def _is_candidate_pair(other: str) -> Column:
    """Check that a posting and struct ``other`` differ in component and pass the size filter."""
    return (col("component") != col(other)["component"]) & _passes_size_filter(other)


def _passes_size_filter(other: str) -> Column:
    return (col("size") <= col(other)["limit"]) & (col(other)["size"] <= col("limit"))


def _distinct_pairs(candidates: DataFrame, other: str) -> DataFrame:
    return candidates.select(
        col("doc").alias("a"), col(other)["doc"].alias("b")
    ).distinct()


def _with_pivots(postings: DataFrame, iteration: int) -> DataFrame:
    """Add a ``pivot`` to the postings of shared signatures, dropping all other postings.

    The pivot is the set in which the signature occurs earliest.
    """
    limit_ratio = floor(100 * col("limit") / col("size")).alias("room")
    tiebreaker = F.hash(lit(iteration), "doc").alias("lot")
    pivot = F.max(struct(limit_ratio, tiebreaker, "doc", "size", "limit", "component"))
    pivots = postings.groupBy("signature").agg(
        pivot.alias("pivot"), F.count("*").alias("sets")
    )
    return join_on(postings, pivots.filter(col("sets") > 1), ["signature"])


def _unresolved_postings(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the postings that could still merge two components.

    Each row has its signature's largest component as ``main``, plus upper bounds on the number of
    sets with that signature (``members``) and of those outside ``main`` (``outsiders``). A posting
    is retained only if it passes the size filter against the other side, so a text that merely
    quotes a large group does not prevent that group's postings from being pruned.
    """
    postings = join_on(postings, labels, ["doc"], "left")
    postings = postings.withColumn("component", coalesce("component", "doc"))
    size_bounds = F.min("size").alias("size"), F.max("limit").alias("limit")
    component_stats = postings.groupBy("signature", "component").agg(
        F.count("*").alias("n"), *size_bounds
    )
    largest_components = component_stats.groupBy("signature").agg(
        F.max(struct("n", "component", "size", "limit")).alias("main"),
        F.count("*").alias("parts"),
    )
    is_main = col("component") == col("main.component")
    n_components = col("parts")
    signature_stats = (
        join_on(
            component_stats,
            largest_components.filter(n_components > 1),
            ["signature"],
            where=~is_main,
        )
        .groupBy("signature", "main", "parts")
        .agg(F.sum("n").alias("outsiders"), struct(*size_bounds).alias("rest"))
    )
    has_candidate = _is_candidate_pair("main") | (
        (is_main | (n_components > 2)) & _passes_size_filter("rest")
    )
    return join_on(
        postings, signature_stats, ["signature"], where=has_candidate
    ).select(
        *_POSTING,
        "component",
        col("main.component").alias("main"),
        (col("main.n") + col("outsiders")).alias("members"),
        "outsiders",
    )


def _cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set outside ``main`` with the sets of other components, using a blocked join."""

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("doc"), ceil(col(count_col) / _BLOCK))

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), ceil(col(count_col) / _BLOCK) - 1))

    non_main = (
        postings.filter(col("component") != col("main"))
        .withColumn("outsider_block", assign_block("outsiders"))
        .withColumn("member_block", explode_blocks("members"))
    )
    members = postings.select(
        "signature",
        struct("doc", "size", "limit", "component").alias("member"),
        assign_block("members").alias("member_block"),
        explode_blocks("outsiders").alias("outsider_block"),
    )
    is_canonical_order = (col("member.component") == col("main")) | (
        col("doc") < col("member.doc")
    )
    join_keys = ["signature", "outsider_block", "member_block"]
    return _distinct_pairs(
        join_on(
            non_main,
            members,
            join_keys,
            where=_is_candidate_pair("member") & is_canonical_order,
        ),
        "member",
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``pairs`` that meet the Jaccard similarity threshold.

    ``b`` may be a hot key, so it is joined last, when the rows already carry the tokens of ``a``
    and partition sizes reflect the skew.
    """
    pairs = materialize(pairs)
    paired_docs = pairs.select(explode(array("a", "b")).alias("doc")).distinct()
    sets = join_on(sets, broadcast_if_small(paired_docs), ["doc"], "left_semi")
    for side in "ab":
        side_sets = sets.select("doc", "size", "tokens").toDF(
            side, f"{side}_size", f"{side}_tokens"
        )
        pairs = join_on(pairs, side_sets, [side])
    overlap = size(array_intersect("a_tokens", "b_tokens")).cast("long")
    is_similar = (100 + percent) * overlap >= percent * (col("a_size") + col("b_size"))
    return materialize(pairs.filter(is_similar).select("a", "b"))
