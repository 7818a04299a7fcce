"""Behavioural segmentation: k-means over per-user open, search, view and purchase counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, lit, log1p

from tapledger.functions.attributes import is_event_type
from tapledger.operators.sessions.activity import ACTION_COUNTS
from tapledger.plans.lineage import materialize
from tapledger.schemas import APP_OPEN

USAGE_COUNTS = {"openCount": APP_OPEN, **ACTION_COUNTS}


def count_user_events(events: DataFrame) -> DataFrame:
    """Count the opens, searches, views and purchases of each user."""
    counts = (
        count_if(is_event_type(event_type)).alias(name)
        for name, event_type in USAGE_COUNTS.items()
    )
    return events.filter(col("userId").isNotNull()).groupBy("userId").agg(*counts)


def assign_segments(model: KMeansModel, event_counts: DataFrame) -> DataFrame:
    """Add the nearest centroid's ``segment`` to ``count_user_events`` output, including for unseen users."""
    return model.transform(_with_log_features(event_counts)).drop("point")


def build_user_segments(
    events: DataFrame, model_path: str, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Fit and save a k-means model, and return each user's event counts and ``segment``.

    Users with identical counts are aggregated into one weighted point, so the training set grows far
    more slowly than the number of users.
    """
    event_counts = materialize(count_user_events(events))
    training_data = materialize(
        _with_log_features(event_counts.groupBy(*USAGE_COUNTS).count())
    )
    if training_data.isEmpty():
        return event_counts.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=1e-2,
        featuresCol="point",
        weightCol="count",
        predictionCol="segment",
    )
    model = kmeans.fit(training_data)
    model.save(model_path)
    return assign_segments(model, event_counts)


def _with_log_features(event_counts: DataFrame) -> DataFrame:
    """Add a feature vector, log-scaled so that a few very large accounts do not dominate the clusters."""
    return event_counts.withColumn(
        "point", array_to_vector(array(*map(log1p, USAGE_COUNTS)))
    )
