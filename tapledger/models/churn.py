"""Churn prediction for recently active users."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    explode,
    lit,
    log,
    log1p,
    when,
)

from tapledger.functions.attributes import is_event_type
from tapledger.functions.times import to_micros, micros_between
from tapledger.models.classifier import predict, train_classifier
from tapledger.plans.lineage import materialize
from tapledger.schemas import APP_OPEN

ACTIVE_DAYS = 28
HORIZON_DAYS = 21

FEATURES = ("logSilence", "logOpens", "logRecentOpens", "logMissedOpens")


def build_churn_examples(events: DataFrame, *as_of_times: datetime) -> DataFrame:
    """Build one example per ``asOf`` time and user with an app open in the preceding ``ACTIVE_DAYS``.

    ``FEATURES`` use only that lookback window. ``churned`` means no app open in the ``HORIZON_DAYS`` from ``asOf``.
    """
    age_days = micros_between("eventTime", "asOf") / to_micros(timedelta(days=1))
    is_past = col("age") > 0
    past_age_days = when(is_past, col("age"))
    open_count = col("opens")
    days_inactive = col("silence")
    return (
        events.filter(is_event_type(APP_OPEN) & col("userId").isNotNull())
        .withColumn("asOf", explode(array(*map(lit, as_of_times))))
        .withColumn("age", age_days)
        .filter((col("age") <= ACTIVE_DAYS) & (col("age") > -HORIZON_DAYS))
        .groupBy("userId", "asOf")
        .agg(
            count_if(is_past).alias("opens"),
            F.sum(F.pow(0.5, past_age_days / 7)).alias("recentOpens"),
            F.min(past_age_days).alias("silence"),
            F.max(past_age_days).alias("span"),
            bool_and(is_past).alias("churned"),
        )
        .filter(open_count > 0)
        .select(
            "userId",
            "asOf",
            "churned",
            log1p(days_inactive).alias("logSilence"),
            log(open_count).alias("logOpens"),
            log("recentOpens").alias("logRecentOpens"),
            # Expected number of opens during the inactive period, given the user's earlier open rate.
            log1p(days_inactive * open_count / (col("span") - days_inactive + 7)).alias(
                "logMissedOpens"
            ),
        )
    )


def predict_churn(events: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Train on the label horizon ending at ``cutoff``, save the model, and score the users active as of ``cutoff``."""
    train_as_of = cutoff - timedelta(days=HORIZON_DAYS)
    examples = materialize(build_churn_examples(events, train_as_of, cutoff))
    model = train_classifier(
        examples.filter(col("asOf") == train_as_of), FEATURES, "churned", model_path
    )
    return predict(model, examples.filter(col("asOf") == cutoff), "userId", "churned")
