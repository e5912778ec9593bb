"""Queries that run each operator with its production settings on a folder of tables.

Large outputs are summarized as lengths and checksums so that runs can be compared cheaply.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    trim,
)

from wardlens.llm import token_files, warc
from wardlens.llm.documents import read_table, select_texts
from wardlens.llm.exact_dedup import find_exact_duplicates
from wardlens.llm.importance import select_by_quality
from wardlens.llm.jaccard.join import near_duplicate_groups
from wardlens.llm.line_rules import clean_lines
from wardlens.llm.packing import (
    tokenize_into_chunks,
    pack,
    unpack_sequences,
    write_packed_sequences,
)
from wardlens.llm.product_codes import encode_vectors, fit_codebooks
from wardlens.llm.sharding import assign_shards
from wardlens.llm.site_templates import extract_text
from wardlens.llm.substrings import remove_repeated_spans
from wardlens.llm.tokens import TOKEN_ID, resolve_tokenizer_path
from wardlens.llm.tree_encoding import encode_documents
from wardlens.llm.vectors import quantize_vectors
from wardlens.llm.whitening import fit_whitening, whiten
from wardlens.operators.joins import with_group_aggregates
from wardlens.sources.folders import materialize, output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's importance against those labeled high quality, and flag the sampled ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    return select_by_quality(docs, labels).drop("text_hash")


def orc_token_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all token IDs to ``output``, read them back and return per-document checksums."""
    path = output_folder(spark, output, "token-files")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    token_files.write_token_files(
        read_table(spark, folder, "documents"), path, tokenizer_path, end_id=1
    )
    return token_files.compute_token_checksums(
        token_files.read_token_files(spark, path)
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    docs = read_table(spark, folder, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    return encode_documents(docs, tokenizer_path, with_decoded=True).select(
        "doc_id",
        (length("ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    quality_df = clean_lines(select_texts(read_table(spark, folder, "documents")))
    return quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs at 75% Jaccard similarity of five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical copy and whether its text was already in the index."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    chunks = tokenize_into_chunks(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizers), end_id=0
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def written_sequences(
    docs: DataFrame, path: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack and write ``docs`` to ``path``, then read them back in the :func:`packed_sequences` schema."""
    write_packed_sequences(
        docs, path, resolve_tokenizer_path(WORD_TOKENIZER, tokenizers), end_id=0
    )
    chunks = unpack_sequences(docs.sparkSession.read.parquet(path)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return chunks.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_text(read_table(spark, folder, "pages"))


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files under ``output``, make them seekable and summarize their records."""
    path = output_folder(spark, output, "warc")
    archives = warc.write_archives(read_table(spark, folder, "pages"), f"{path}/whole")
    warc.normalise_archives(archives, f"{path}/seekable")
    return warc.describe_pages(
        warc.read_records(warc.read_index(spark, f"{path}/seekable"))
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of 16 shuffled shards, balanced by row count."""
    doc_stats_df = select_texts(read_table(spark, folder, "documents")).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(doc_stats_df, shards=16).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word spans, and return word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_spans(
        read_table(spark, folder, "documents"), width=35
    )
    normalized_text = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top four whitened components of each vector, along with the fit statistics."""
    vectors = quantize_vectors(read_table(spark, folder, "embeddings"), 256)
    model = fit_whitening(vectors, components=4)
    whitened_df = whiten(vectors, model).select(
        "vec_id", "whitened", model.deviation("embedding").alias("deviation")
    )
    explained_variance = array(*map(lit, model.explained.tolist())).cast(
        "array<double>"
    )
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(explained_variance, "pos").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's four-byte PQ code and squared error, and the total error for its label."""
    vectors = quantize_vectors(read_table(spark, folder, "embeddings"), 1024)
    codebooks = fit_codebooks(vectors, parts=4, size=256, rounds=4)
    encoded_df = encode_vectors(vectors, codebooks)
    encoded_df = materialize(encoded_df.select("vec_id", "label", "code", "error"))
    serialized_codebooks = ",".join(map(str, codebooks.ravel().tolist()))
    return with_group_aggregates(
        encoded_df, ["label"], F.sum("error").alias("label_error")
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )
