"""Predict whether billing will confirm a new purchase."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p, when

from tapledger.functions.ordering import first_per_group, nulls_last
from tapledger.models.classifier import predict, train_classifier
from tapledger.operators.journeys.last_touch import last_touch_attribution
from tapledger.operators.ledger.versions import starting_rows
from tapledger.plans.lineage import materialize

FEATURES = ("campaignId", "channelId", "lacksCost", "logCost")


def build_purchase_examples(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build each purchase id's label and ``FEATURES``: its cost and the last-touch attribution of its first event."""
    attributions = first_per_group(
        last_touch_attribution(clicks),
        ["purchaseId"],
        nulls_last("eventTime", "campaignId", "channelId"),
    )
    cost = col("billingCost")
    log_cost = when((cost > 0) & (cost < float("inf")), log1p(cost))
    return (
        starting_rows(purchases)
        .join(attributions, "purchaseId", "left")
        .select(
            "purchaseId",
            "purchaseTime",
            "isConfirmed",
            "campaignId",
            "channelId",
            log_cost.isNull().cast("double").alias("lacksCost"),
            log_cost.alias("logCost"),
        )
    )


def predict_confirmations(
    clicks: DataFrame, purchases: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on labelled purchases billed before ``cutoff``, save the model, and score those billed at or after it."""
    examples = materialize(build_purchase_examples(clicks, purchases))
    train_df = examples.filter(
        (col("purchaseTime") < cutoff) & col("isConfirmed").isNotNull()
    )
    model = train_classifier(train_df, FEATURES, "isConfirmed", model_path)
    return predict(
        model,
        examples.filter(col("purchaseTime") >= cutoff),
        "purchaseId",
        "isConfirmed",
    )
