"""Run the models on the tables in a data directory. Trained models are saved to new scratch directories."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tapledger.models import (
    churn,
    confirmation,
    conversion,
    forecast,
    lift,
    recommendations,
    segments,
)
from tapledger.operators.events.queries import prepare_clicks
from tapledger.operators.reports.queries import daily_campaign_revenue
from tapledger.plans.lineage import new_scratch_dir
from tapledger.sources.tables import read_clickstream, read_purchases

CUTOFF = datetime(2025, 5, 5, tzinfo=UTC)


def session_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the conversion probability, as of session start, for each session starting at or after ``cutoff``."""
    model_path = new_scratch_dir(spark, "conversion-model")
    return conversion.predict_conversions(
        prepare_clicks(spark, data_dir), cutoff, model_path
    )


def purchase_confirmation_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability of billing confirmation for each purchase at or after ``cutoff``."""
    clicks = prepare_clicks(spark, data_dir)
    purchases = read_purchases(spark, data_dir)
    return confirmation.predict_confirmations(
        clicks, purchases, cutoff, new_scratch_dir(spark, "confirmation-model")
    )


def churn_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict churn probability (no app open for three weeks) for users active in the four weeks before ``cutoff``."""
    return churn.predict_churn(
        read_clickstream(spark, data_dir), cutoff, new_scratch_dir(spark, "churn-model")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five segments based on their open, search, view and purchase activity."""
    return segments.build_user_segments(
        read_clickstream(spark, data_dir), new_scratch_dir(spark, "segment-centres")
    )


def campaign_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend five campaigns per user that similar users opened before ``cutoff`` but this user did not."""
    return recommendations.campaign_recommendations(
        prepare_clicks(spark, data_dir), cutoff
    )


def campaign_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each active campaign's forecast and actual confirmed revenue for the seven days from ``cutoff``."""
    return forecast.campaign_revenue_forecast(
        daily_campaign_revenue(spark, data_dir), cutoff.date()
    )


def campaign_incremental_lift(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Estimate each campaign's incremental revenue against matched controls for the three weeks from ``cutoff``."""
    clicks = prepare_clicks(spark, data_dir)
    purchases = read_purchases(spark, data_dir)
    return lift.campaign_incremental_lift(clicks, purchases, cutoff)
