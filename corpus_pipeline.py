"""Five-stage pipeline that turns raw documents into training sequences on disk.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve the input columns, including extra ones, regardless of their names or
null values. Every stage handles texts of any length without truncation, and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm.documents import filter_kept_rows, read_table
from wardlens.llm.exact_dedup import find_exact_duplicates
from wardlens.llm.importance import select_by_quality
from wardlens.llm.jaccard.join import near_duplicate_groups
from wardlens.llm.line_rules import filter_clean_docs
from wardlens.llm.queries import written_sequences
from wardlens.sources.folders import ScratchFolder, output_folder, materialization_scope


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-sample documents that resemble those marked as high quality in ``labels``.

    Null and empty texts get a neutral weight and are left for the quality rules to remove. Rows
    with a null ID are unlabeled but weighted like any other. Duplicate rows tie in rank; if the
    sample cutoff falls among them, one is kept.
    """
    return filter_kept_rows(
        docs, select_by_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, and drop documents that are short, repetitive or lose too much text.

    Null and empty texts are dropped. IDs are ignored, so duplicate rows get the same result.
    """
    return filter_clean_docs(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID.

    Null and empty texts are treated as equal. Null IDs rank last, and only one tied row is kept.
    """
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group of near-duplicates.

    Null and blank texts are never grouped, so all are kept. Null IDs rank last, and only one tied
    row is kept.
    """
    return filter_kept_rows(docs, near_duplicate_groups(docs))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write sequences of up to 2048 tokens to ``<output>/sequences`` and return the chunk layout.

    A null or empty text becomes a single end-of-text token. Every row is packed, including
    duplicates and rows with a null ID.
    """
    return written_sequences(
        docs, f"{output_folder(spark, output, 'corpus')}/sequences"
    )


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the layout of the sequences under ``output``.

    Intermediate results are materialized as Parquet between stages. Only the sequences remain on
    disk afterwards.
    """
    *filter_stages, (_, sink) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    with materialization_scope():
        for _, stage in filter_stages:
            scratch = ScratchFolder(spark)
            with materialization_scope():
                docs = scratch.store(stage(spark, docs, sf_dir))
            if previous_scratch is not None:
                previous_scratch.discard()
            previous_scratch = scratch
        return sink(spark, docs, sf_dir, output)
