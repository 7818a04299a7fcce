"""Convert raw documents to token ids: filter toxicity, deduplicate, decontaminate, mask secrets, and tokenize.

Each stage is checkpointed to shared storage, so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, size, struct, when

from tapledger.llm.decontamination import drop_contaminated
from tapledger.llm.frames import temp_column_name, stored
from tapledger.llm.near_duplicates import drop_near_duplicates
from tapledger.llm.pieces import encode_pieces
from tapledger.llm.secret_scan import mask_secrets, scan_secrets
from tapledger.llm.tables import (
    TOXICITY_THRESHOLD,
    fit_corpus_toxicity_model,
    load_default_piece_model,
    read_corpus_table,
)
from tapledger.llm.toxicity import score_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Null and empty texts are kept; columns are unchanged."""
    row_col = temp_column_name("row")
    scored = score_toxicity(
        docs.select("text", struct("*").alias(row_col)),
        fit_corpus_toxicity_model(spark, sf_dir),
    )
    return scored.filter(col("score") < TOXICITY_THRESHOLD).select(f"{row_col}.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Other rows and all columns are unchanged."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the affected rows. All rows and other columns are preserved."""
    backup_col = temp_column_name("secrets")
    masked = mask_secrets(scan_secrets(docs.withColumnRenamed("secrets", backup_col)))
    if "n_chars" in docs.columns:
        length = when(size("secrets") > 0, F.length("text")).otherwise(col("n_chars"))
        masked = masked.withColumn("n_chars", length)
    return masked.drop("secrets").withColumnRenamed(backup_col, "secrets")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize to ``doc_id``, ``n_pieces`` and ``piece_ids``. Null text yields nulls; empty text yields no tokens."""
    encoded = encode_pieces(docs, load_default_piece_model())
    return encoded.select(
        "doc_id", array_size("piece_ids").cast("long").alias("n_pieces"), "piece_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the token ids of those that remain."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
