"""Recency, frequency and monetary value (RFM) scoring of buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tapledger.functions.money import (
    EXACT_DECIMAL_TYPE,
    to_revenue_or_zero,
    amount_sort_keys,
    sum_amounts,
)
from tapledger.operators.attribution.projection import confirmed_purchases, weighted
from tapledger.plans.lineage import materialize
from tapledger.plans.running import RunningSum, PartitionSum
from tapledger.plans.scans import Scan, scan_by_key

TOP_SCORE = 5

# Attribution columns that this module requires in a pre-aggregated projection.
BUYER_COLUMNS = ("userId", "eventTime")


def aggregate_buyer_totals(projection: DataFrame) -> DataFrame:
    """Aggregate confirmed purchases into each buyer's latest event time, distinct order count and exact total."""
    return (
        confirmed_purchases(weighted(projection))
        .groupBy("userId")
        .agg(
            F.max("eventTime").alias("lastPurchase"),
            count_distinct("purchaseId").alias("orderCount"),
            sum_amounts().alias("amount"),
        )
    )


def user_value_scores(projection: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on each RFM metric, by the exact share of buyers with a smaller value.

    To avoid a global sort of buyers, only the score thresholds are computed (at most twelve values), and
    each buyer is compared against them.
    """
    buyers = materialize(aggregate_buyer_totals(projection))
    metrics = {
        "recencyScore": _to_comparable_metric(lit(0), unix_micros("lastPurchase")),
        "frequencyScore": _to_comparable_metric(lit(0), col("orderCount")),
        "spendScore": _to_comparable_metric(*amount_sort_keys()),
    }
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in sorted(
        _compute_score_thresholds(buyers, metrics).collect()
    ):
        scores[name] = when(
            metrics[name] >= _to_comparable_metric(*map(lit, threshold)), score
        ).otherwise(scores[name])
    return buyers.select(
        "userId",
        "lastPurchase",
        "orderCount",
        to_revenue_or_zero().alias("revenue"),
        *(score.alias(name) for name, score in scores.items()),
    )


def _to_comparable_metric(coarse_key: Column, fine_key: Column) -> Column:
    """Convert sort keys to a common struct type that supports exact comparison for all three metrics."""
    return struct(
        zeroifnull(coarse_key).cast("double").alias("coarse"),
        fine_key.cast(EXACT_DECIMAL_TYPE).alias("fine"),
    )


def _compute_score_thresholds(
    buyers: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    """Return the minimum value of each metric for every observed score above 1."""

    def compute_cumulative_counts(metric_values: DataFrame, scan: Scan) -> DataFrame:
        histogram = metric_values.groupBy("measure", "value").count()
        return scan(
            histogram,
            ["value"],
            reached=RunningSum(col("count")),
            total=PartitionSum(col("count")),
        )

    metric_values = buyers.unpivot(
        [], [value.alias(name) for name, value in metrics.items()], "measure", "value"
    )
    score = 1 + floor((col("reached") - col("count")) * TOP_SCORE / col("total"))
    return (
        scan_by_key(metric_values, "measure", compute_cumulative_counts, time=None)
        .filter(score > 1)
        .groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("floor"))
    )
