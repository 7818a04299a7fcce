"""Predict at session start whether the session will convert to a purchase."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log, log1p, when

from tapledger.functions.attributes import is_event_type
from tapledger.functions.filters import not_null
from tapledger.models.classifier import predict, train_classifier
from tapledger.operators.events.prepare import attribution_events
from tapledger.operators.sessions.activity import session_activity
from tapledger.plans.lineage import materialize
from tapledger.plans.running import RunningCount
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.schemas import APP_OPEN, PURCHASE

FEATURES = (
    "campaignId",
    "channelId",
    "hasBought",
    "logBuyingRate",
    "logPurchases",
    "logFruitlessOpens",
)


def build_session_examples(clicks: DataFrame) -> DataFrame:
    """Build each complete session's ``converted`` label and its ``FEATURES`` from strictly earlier events."""
    sessions = session_activity(attribution_events(clicks)).select(
        "userId",
        "num",
        col("startTime").alias("eventTime"),
        "endTime",
        "campaignId",
        "channelId",
        (col("purchaseCount") > 0).alias("converted"),
    )
    opens_and_purchases = clicks.filter(
        is_event_type(APP_OPEN, PURCHASE) & not_null("userId", "eventTime")
    )
    history = opens_and_purchases.select("userId", "eventTime", "eventType")

    def count_prior_events(df: DataFrame, scan: Scan) -> DataFrame:
        # Session rows have a null eventType, so they sort before events with the same timestamp.
        running_counts = scan(
            df,
            ["eventTime", "eventType"],
            opens=RunningCount(is_event_type(APP_OPEN)),
            purchases=RunningCount(is_event_type(PURCHASE)),
        )
        return running_counts.filter(col("eventType").isNull())

    timeline = sessions.unionByName(history, allowMissingColumns=True)
    prior_opens = col("opens")
    prior_purchases = col("purchases")
    return scan_by_key(timeline, "userId", count_prior_events, sized_by=history).select(
        "userId",
        "num",
        col("eventTime").alias("startTime"),
        "endTime",
        "converted",
        "campaignId",
        "channelId",
        (prior_purchases > 0).cast("double").alias("hasBought"),
        when(prior_purchases > 0, log((prior_purchases + 1) / (prior_opens + 4))).alias(
            "logBuyingRate"
        ),
        log1p(prior_purchases).alias("logPurchases"),
        when(prior_purchases == 0, log1p(prior_opens)).alias("logFruitlessOpens"),
    )


def predict_conversions(
    clicks: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on sessions that ended before ``cutoff``, save the model, and score those starting at or after it."""
    examples = materialize(build_session_examples(clicks))
    model = train_classifier(
        examples.filter(col("endTime") < cutoff), FEATURES, "converted", model_path
    )
    return predict(
        model, examples.filter(col("startTime") >= cutoff), "userId", "num", "converted"
    )
