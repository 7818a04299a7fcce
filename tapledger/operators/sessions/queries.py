"""Session queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.events.queries import attribution_events, prepare_clicks
from tapledger.operators.sessions import activity, concurrency, frames, visits
from tapledger.sources.tables import read_clickstream


def session_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's numbered opens and closes with their successors, for debugging sessionization."""
    return frames.session_boundaries(prepare_clicks(spark, data_dir))


def session_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, spanning from an open to the next open or close."""
    return frames.session_frames(prepare_clicks(spark, data_dir))


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and action counts of every complete session, including those without a purchase."""
    return activity.session_facts(
        activity.session_activity(prepare_clicks(spark, data_dir))
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel step (search, view, purchase) per campaign and channel."""
    return activity.campaign_funnel(
        activity.session_activity(prepare_clicks(spark, data_dir))
    )


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from session start to first purchase per channel."""
    return activity.time_to_purchase(
        activity.session_activity(attribution_events(spark, data_dir))
    )


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session duration per campaign."""
    return activity.approx_session_length_quantiles(session_frames(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per hour across all users."""
    return concurrency.concurrent_sessions(session_frames(spark, data_dir))


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events on inactivity gaps over 30 minutes, for use when opens and closes are unreliable."""
    return visits.inactivity_sessions(prepare_clicks(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean time gap of transitions between event types."""
    return visits.event_transitions(read_clickstream(spark, data_dir))
