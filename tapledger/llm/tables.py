"""Helpers for loading the corpus tables in a data directory and their associated models."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tapledger.llm.piece_model import PieceModel
from tapledger.llm.toxicity import ToxicityModel, fit_toxicity_model

TOXICITY_THRESHOLD = 0.7
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout split, the third of the corpus whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus in ``data_dir``, excluding held-out labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def load_default_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``model_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
