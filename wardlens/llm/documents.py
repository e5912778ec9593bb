"""Column and DataFrame helpers for document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    equal_null,
    every,
    lit,
    octet_length,
    some,
    xxhash64,
)

from wardlens.llm.numbering import add_row_numbers
from wardlens.operators.joins import broadcast_if_small
from wardlens.sources.folders import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def coalesce_empty(column: Column | str) -> Column:
    """Replace nulls in ``column`` with the empty string."""
    return coalesce(column, lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid conflicts with other columns."""
    return docs.select(col("doc_id").cast("long"), coalesce_empty("text").alias("text"))


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(coalesce_empty(text))


def with_doc_keys(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return :func:`select_texts` with a unique ``doc`` key, and the total text size in bytes.

    ``doc`` equals ``doc_id``, or is a row number in id order if any id is null or duplicated.
    """
    texts = select_texts(docs)
    has_unique_ids, total_bytes = texts.agg(
        count_distinct("doc_id") == count("*"), F.sum(octet_length("text"))
    ).first()
    if has_unique_ids:
        return texts.withColumn("doc", col("doc_id")), total_bytes or 0
    return (
        add_row_numbers(texts, [asc_nulls_last("doc_id"), text_hash()], "doc").rows,
        total_bytes,
    )


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by the ``kept`` flag in ``decisions`` (``doc_id``, ``text_hash``, ``kept``).

    If rows with the same id and text have conflicting decisions, one of them is kept.
    """
    decisions_by_key = decisions.groupBy("doc_id", "text_hash").agg(
        every("kept").alias("all_kept"), some("kept").alias("one_kept")
    )
    rejected_keys = materialize(decisions_by_key.filter(~col("all_kept")))
    retained_docs = _join_on_doc_keys(docs, rejected_keys, "left_anti")
    if rejected_keys.filter("one_kept").isEmpty():
        return retained_docs
    hash_col = unique_column_name(docs, "content")
    duplicates = _join_on_doc_keys(
        docs, rejected_keys.filter("one_kept"), "left_semi"
    ).withColumn(hash_col, text_hash())
    return retained_docs.union(
        duplicates.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _join_on_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    id_col = unique_column_name(docs, "listed_id")
    hash_col = unique_column_name(docs, "listed_hash")
    join_keys = broadcast_if_small(
        doc_keys.select("doc_id", "text_hash").toDF(id_col, hash_col)
    )
    join_condition = equal_null("doc_id", id_col) & (text_hash() == col(hash_col))
    return docs.join(join_keys, join_condition, how)
