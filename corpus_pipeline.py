"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. Every stage except the
last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm import corpus, queries
from tableferry.llm.decontamination import drop_contaminated
from tableferry.llm.line_dedup import deduplicate_lines
from tableferry.llm.quality import score_quality
from tableferry.llm.scratch import ScratchSpace
from tableferry.llm.simhash import drop_near_duplicates
from tableferry.queries.workspace import load


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line-level quality model, including null and blank ones.

    Scores depend only on the text, so null ids and duplicate rows are preserved.
    """
    scored_df = score_quality(
        corpus.nest_original_columns(docs), queries.fit_quality_model(docs, sf_dir)
    )
    return scored_df.filter(F.col("score") >= queries.MIN_QUALITY).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents this leaves blank.

    ``n_chars`` is recomputed, and null text becomes an empty string. Null ids sort last, and rows
    with the same id and text keep the same lines.
    """
    nested_df = corpus.nest_original_columns(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduplicated_df = deduplicate_lines(nested_df)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    filtered_df = deduplicated_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate cluster.

    Rows are linked when their SimHashes of 3-word shingles are within Hamming distance 2. Exact
    duplicates cluster together, as do all texts with no words. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that copy a benchmark item. Keep all others, including nulls and duplicates."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 4,096-token sequences. Null text yields only the EOS id."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        # Packing materializes the token ids, so its result stays valid after scratch cleanup.
        return final_stage(spark, docs, sf_dir)
