"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality) and ``benchmark``
(item_id, text). Large outputs, such as token ids, are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry import storage
from tableferry.llm import quality, secret_scan, token_files
from tableferry.llm.crf import LinearChainCRF
from tableferry.llm.decontamination import find_contamination
from tableferry.llm.line_dedup import deduplicate_lines
from tableferry.llm.packing import pack_documents
from tableferry.llm.simhash import group_near_duplicates
from tableferry.llm.substring_dedup import remove_repeated_passages
from tableferry.llm.suffix_dedup import remove_repeated_bytes
from tableferry.llm.tokens import Vocabulary
from tableferry.queries.workspace import load

MIN_QUALITY = 0.3


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 4,096-token sequences."""
    return pack_for_training(load(spark, data_dir, "documents")).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return the pieces with token ids and their CRC-32."""
    pieces = pack_documents(docs, Vocabulary.load("word_bpe_49k.json", end_id=2))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within one edit of an earlier line."""
    deduplicated = deduplicate_lines(load(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 400-byte substrings."""
    return remove_repeated_bytes(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = group_near_duplicates(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches between documents and benchmark items, with their location and similarity."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def exported_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents as Arrow token files and return a per-document summary of their contents."""
    output_dir = storage.new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    token_files.write_token_files(
        load(spark, data_dir, "documents"), output_dir, vocabulary
    )
    exported = token_files.read_documents(spark, output_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 13-word passages found in an earlier document."""
    deduplicated = remove_repeated_passages(load(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest for the known kinds."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    known_kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.scan_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set."""
    docs = load(spark, data_dir, "documents")
    return quality.score_quality(docs, fit_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> LinearChainCRF:
    """Train the quality model on ``docs`` and the labels in ``data_dir``, excluding the holdout set."""
    labels = load(docs.sparkSession, data_dir, "labels")
    return quality.train_quality_model(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
