"""Readers for the tables in a data directory, each stored as ``NAME.parquet`` (a single file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

from tapledger.schemas import (
    CAMPAIGN_HOLDOUT_SCHEMA,
    CAMPAIGN_SPEND_SCHEMA,
    DELIVERED_EVENTS_SCHEMA,
    DELIVERED_PURCHASES_SCHEMA,
    PURCHASE_UPDATES_SCHEMA,
    conform_to_schema,
    build_schema,
)

ARCHIVED_LINES_SCHEMA = build_schema(
    fileName=StringType(), lineNo=LongType(), line=StringType()
)


def read_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clickstream, with one row per delivered app event, including duplicates."""
    return _read(spark, data_dir, "clickstream", DELIVERED_EVENTS_SCHEMA)


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchases, with one row per delivered ledger entry. A purchase ID may appear more than once."""
    return _read(spark, data_dir, "purchases", DELIVERED_PURCHASES_SCHEMA)


def read_purchase_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchase updates, with one row per delivered ledger correction."""
    return _read(spark, data_dir, "purchase_updates", PURCHASE_UPDATES_SCHEMA)


def read_campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read campaign spend, with one row per delivered advertising charge or refund."""
    return _read(spark, data_dir, "campaign_spend", CAMPAIGN_SPEND_SCHEMA)


def read_campaign_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read campaign holdout test assignments, with one row per delivered user enrolment."""
    return _read(spark, data_dir, "campaign_holdout", CAMPAIGN_HOLDOUT_SCHEMA)


def read_archived_lines(
    spark: SparkSession, data_dir: str, feed_name: str
) -> DataFrame:
    """Read a feed's archived CSV files, with one row per line."""
    return _read(spark, data_dir, f"{feed_name}_csv", ARCHIVED_LINES_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"), schema
    )
