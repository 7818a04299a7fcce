"""Incremental revenue per campaign, estimated by coarsened exact matching.

Users are stratified by their app opens and spend before the study period, and by their app opens during it.
The latter controls for confounding: more active users see more campaigns and also buy more, regardless of any
campaign effect. Within each stratum, users reached by a campaign (treated) are compared with the rest (controls).
The result is the campaign's effect relative to the other traffic sources of equally active users. The estimate is
observational, so it adjusts only for the differences between users that the strata capture.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    nullif,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from tapledger.functions.attributes import is_event_type
from tapledger.functions.money import confirmed_amount, to_revenue_or_zero, sum_amounts
from tapledger.functions.ordering import first_per_group, nulls_last
from tapledger.operators.ledger.versions import starting_rows
from tapledger.plans.lineage import materialize
from tapledger.plans.stacking import SOURCE_COLUMN, union_with_source
from tapledger.schemas import APP_OPEN, PURCHASE

STUDY_LENGTH = timedelta(days=21)


def campaign_incremental_lift(
    clicks: DataFrame,
    purchases: DataFrame,
    start: datetime,
    duration: timedelta = STUDY_LENGTH,
) -> DataFrame:
    """Estimate lift, returning one row per campaign with an app open during the study period.

    ``matchedUsers`` counts the ``reachedUsers`` with at least one control in their stratum. ``revenue`` is their
    spend in the period, and ``baselineRevenue`` is the counterfactual estimated from the controls. The difference is
    ``incrementalRevenue``, reported with ``standardError`` and ``liftPerUser``. These amounts are null without a match.
    """
    cohort = materialize(
        _build_study_cohort(clicks, purchases, start, start + duration)
    )
    stratum_stats = cohort.groupBy("stratum").agg(
        count("*").alias("stratumUsers"),
        F.sum("spend").alias("stratumSpend"),
        var_samp("spend").alias("variance"),
    )
    treated_stats = (
        cohort.select("stratum", "spend", explode("campaigns").alias("campaignId"))
        .groupBy("campaignId", "stratum")
        .agg(count("*").alias("users"), F.sum("spend").alias("spend"))
    )
    # Derive control totals as stratum minus treated to avoid cross joining users with campaigns.
    control_count = nullif(col("stratumUsers") - col("users"), lit(0))
    baseline = col("users") * (col("stratumSpend") - col("spend")) / control_count
    lift_variance = col("variance") * col("users") * col("stratumUsers") / control_count
    return (
        treated_stats.join(stratum_stats, "stratum")
        .groupBy("campaignId")
        .agg(
            F.sum("users").alias("reachedUsers"),
            F.sum(when(control_count.isNotNull(), col("users")).otherwise(0)).alias(
                "matchedUsers"
            ),
            F.sum(when(control_count.isNotNull(), col("spend"))).alias("revenue"),
            F.sum(baseline).alias("baselineRevenue"),
            F.sum(col("spend") - baseline).alias("incrementalRevenue"),
            sqrt(F.sum(lift_variance)).alias("standardError"),
        )
        .withColumn("liftPerUser", try_divide("incrementalRevenue", "matchedUsers"))
    )


def _build_study_cohort(
    clicks: DataFrame, purchases: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the ``stratum``, ``spend`` and distinct ``campaigns`` of each user with an app open in the period.

    Orders are deduplicated by purchase id and attributed to the user with the earliest purchase event.
    """
    user_events = clicks.filter(col("userId").isNotNull() & (col("eventTime") < end))
    purchase_events = user_events.filter(is_event_type(PURCHASE)).select(
        "purchaseId", "userId", "eventTime"
    )
    orders = first_per_group(
        purchase_events, ["purchaseId"], nulls_last("eventTime", "userId")
    )
    billed_orders = orders.join(starting_rows(purchases), "purchaseId")
    activity = union_with_source(
        opens=user_events.filter(is_event_type(APP_OPEN)).select(
            "userId", "eventTime", "campaignId"
        ),
        orders=billed_orders.select(
            "userId", "eventTime", confirmed_amount().alias("amount")
        ),
    )
    in_period = col("eventTime") >= start
    is_open = col(SOURCE_COLUMN) == "opens"
    stratum = struct(
        _log_bucket(count_if(is_open & ~in_period), 3).alias("opensBefore"),
        _log_bucket(
            to_revenue_or_zero(sum_amounts(when(~in_period, col("amount")))), 4
        ).alias("spendBefore"),
        _log_bucket(count_if(is_open & in_period), 1.25).alias("opensDuring"),
    )
    return (
        activity.groupBy("userId")
        .agg(
            stratum.alias("stratum"),
            to_revenue_or_zero(sum_amounts(when(in_period, col("amount")))).alias(
                "spend"
            ),
            collect_set(when(in_period, col("campaignId"))).alias("campaigns"),
        )
        .filter(col("stratum.opensDuring") > 0)
        .drop("userId")
    )


def _log_bucket(value: Column, base: float) -> Column:
    """Bucket ``value`` on a log scale with the given ``base``; null and non-positive values go in bucket 0."""
    return ceil(log(float(base), 1 + greatest(value, lit(0))))
