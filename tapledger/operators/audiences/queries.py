"""Audience queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.attribution.queries import folded_projection
from tapledger.operators.audiences import acquisition, overlap, reach, value
from tapledger.operators.events.queries import prepare_clicks
from tapledger.plans.lineage import new_scratch_dir
from tapledger.sources.parquet import write_and_reload
from tapledger.sources.tables import read_clickstream


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of users by the week and channel of their first open."""
    return acquisition.acquisition_cohorts(prepare_clicks(spark, data_dir))


def acquisition_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total user spend per first-touch campaign, regardless of which campaign converted each sale."""
    projection = folded_projection(spark, data_dir, *value.BUYER_COLUMNS)
    return acquisition.acquisition_value(prepare_clicks(spark, data_dir), projection)


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM), for targeting."""
    return value.user_value_scores(
        folded_projection(spark, data_dir, *value.BUYER_COLUMNS)
    )


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap between each pair of campaigns."""
    return overlap.campaign_audience_overlap(prepare_clicks(spark, data_dir))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per campaign, per channel and in total."""
    return reach.approx_campaign_reach(prepare_clicks(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one user sketch per day, then estimate daily, weekly and monthly active users from the sketches."""
    sketches = reach.daily_user_sketches(read_clickstream(spark, data_dir))
    return reach.rolling_active_users(
        write_and_reload(sketches, new_scratch_dir(spark, "daily-users"))
    )
