"""Event preparation queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.events import prepare
from tapledger.sources.tables import read_clickstream


def repair_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clickstream with plain JSON attributes, for consumers that need keys beyond the three ids."""
    return prepare.repair_attributes(read_clickstream(spark, data_dir))


def prepare_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with repaired attributes and extracted campaign, channel and purchase ids."""
    return prepare.prepare_clicks(read_clickstream(spark, data_dir))


def attribution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, purchase and close events with their ids, as the narrow input table for attribution."""
    return prepare.attribution_events(prepare_clicks(spark, data_dir))


def collapse_simultaneous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one open, purchase or close per user and timestamp, as used by sequence attribution."""
    return prepare.collapse_simultaneous_events(prepare_clicks(spark, data_dir))
