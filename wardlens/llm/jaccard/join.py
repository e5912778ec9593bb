"""End-to-end pipeline for the near-duplicate similarity join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from wardlens.llm.documents import with_doc_keys, text_hash
from wardlens.llm.jaccard.links import find_similar_components
from wardlens.llm.jaccard.screening import CandidateFilter
from wardlens.llm.jaccard.sets import build_shared_token_sets
from wardlens.llm.jaccard.signatures import CLASS_LEVELS, compute_signatures
from wardlens.operators.joins import broadcast_if_small, join_on, with_group_aggregates
from wardlens.session import RELEASE_SHUFFLES, settings
from wardlens.sources.folders import (
    RollingCheckpoint,
    materialize,
    materialize_with_cleanup,
)


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    class_levels: tuple[int, ...] = CLASS_LEVELS,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``component_size`` and a ``kept`` flag per row.

    Each text is represented by its set of ``width``-word shingles, identified by 64-bit hashes. Two
    texts match if their Jaccard similarity is at least ``percent`` percent. ``component_id`` is the
    smallest id in the connected component, and that row is kept. No match is lost to sampling or
    caps; ``class_levels`` only sets the token frequencies, as powers of two, at which tokens are
    indexed in larger combinations.

    A text with fewer than ``width`` words is one shingle. A null or blank text has no shingles,
    matches nothing and is kept. Long texts are not truncated. Rows with a null or duplicate id are
    treated as separate documents; null ids sort last, and only one row is kept on a tie. Other
    columns are ignored, and empty input gives an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")

    def build_groups() -> DataFrame:
        texts, text_bytes = with_doc_keys(docs)
        candidate_filter = CandidateFilter.sized(
            docs.sparkSession, text_bytes, width, percent
        )
        rows, candidates = _prefilter_candidates(texts, candidate_filter)
        (total_tokens,) = candidates.agg(F.sum("size")).first()
        texts = texts.join(broadcast_if_small(candidates), "doc", "left_semi")
        sets = materialize(
            build_shared_token_sets(texts, total_tokens or 0, width, percent)
        )
        labels = find_similar_components(
            sets, compute_signatures(sets, percent, class_levels), percent
        )
        return _propagate_labels(rows, labels)

    with settings(docs.sparkSession, RELEASE_SHUFFLES):
        return materialize_with_cleanup(docs.sparkSession, build_groups)


def _prefilter_candidates(
    texts: DataFrame, candidate_filter: CandidateFilter
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical shingle sets and filter out those that cannot have a match.

    Return all rows, each with the representative doc of its set in ``first``, and the
    representatives that pass the filter.
    """
    checkpoint = RollingCheckpoint()
    set_stats = checkpoint.store(
        candidate_filter.measure(texts.withColumn("text_hash", text_hash()))
    )
    rows = with_group_aggregates(
        set_stats.drop("cells"), ["digest"], F.min("doc").alias("first")
    )
    rows = materialize(rows.drop("digest"))
    duplicates = broadcast_if_small(
        rows.filter(col("doc") != col("first")).select("doc")
    )
    candidates = materialize(
        candidate_filter.hopeful(set_stats.join(duplicates, "doc", "left_anti"))
    )
    checkpoint.discard()
    return rows, candidates


def _propagate_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate component ``labels`` from each representative to all rows with the same set."""
    rows = join_on(rows, labels.withColumnRenamed("doc", "first"), ["first"], "left")
    component = when(col("size") > 0, coalesce("component", "first")).otherwise(
        col("doc")
    )
    rows = rows.select(
        "doc", "doc_id", "text_hash", "size", component.alias("component")
    )
    return with_group_aggregates(
        materialize(rows),
        ["component"],
        F.min("doc_id").alias("component_id"),
        count("*").alias("component_size"),
        F.min("doc").alias("keeper"),
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        "component_id",
        "component_size",
        (col("doc") == col("keeper")).alias("kept"),
        "text_hash",
    )
