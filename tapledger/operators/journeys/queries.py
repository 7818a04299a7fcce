"""Journey queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.events.queries import prepare_clicks
from tapledger.operators.journeys import last_touch, markov, multi_touch, paths
from tapledger.sources.tables import read_purchases


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase event to its user's latest campaign open within seven days, ignoring closes."""
    return last_touch.last_touch_attribution(prepare_clicks(spark, data_dir))


def journey_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per touch or conversion, a long format that supports journeys of any length."""
    return paths.journey_steps(prepare_clicks(spark, data_dir))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's history into journeys: channel sequences that end in a purchase or have yet to convert."""
    return paths.purchase_journeys(journey_steps(spark, data_dir))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and conversion rate of each channel path."""
    return paths.conversion_paths(journey_steps(spark, data_dir))


def channel_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the converted journeys that each channel began, assisted and closed."""
    return paths.channel_assists(journey_steps(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per campaign and channel under first-touch, last-touch, linear and time-decay attribution."""
    return multi_touch.multi_touch_attribution(
        journey_steps(spark, data_dir), read_purchases(spark, data_dir)
    )


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each channel by its removal effect: the relative drop in conversion probability without it."""
    return markov.markov_channel_attribution(journey_steps(spark, data_dir))
