"""First-touch acquisition analysis: user retention and lifetime spend, grouped by first app open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from tapledger.functions.attributes import is_event_type
from tapledger.functions.filters import not_null
from tapledger.functions.money import to_revenue_or_zero, sum_amounts
from tapledger.functions.ordering import OPEN_TIEBREAKERS, sort_key_struct
from tapledger.functions.times import utc_week
from tapledger.operators.audiences.value import aggregate_buyer_totals
from tapledger.schemas import APP_OPEN


def _filter_timestamped_opens(clicks: DataFrame) -> DataFrame:
    return clicks.filter(is_event_type(APP_OPEN)).filter(
        not_null("userId", "eventTime")
    )


def _first_open_agg() -> Column:
    return F.min(sort_key_struct("eventTime", *OPEN_TIEBREAKERS))


def acquisition_cohorts(clicks: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the UTC week and channel of each user's first open."""
    active_weeks = (
        _filter_timestamped_opens(clicks)
        .groupBy("userId", utc_week("eventTime").alias("week"))
        .agg(_first_open_agg().alias("firstOpen"))
        .withColumn("firstOpen", F.min("firstOpen").over(Window.partitionBy("userId")))
    )
    cohort_week = utc_week("firstOpen.eventTime")
    week_offset = (datediff("week", cohort_week) / 7).cast("int")
    # Every member is active in week 0, so the maximum weekly active user count is the cohort size.
    cohort_size = F.max("activeUsers").over(
        Window.partitionBy("cohortWeek", "channelId")
    )
    return (
        active_weeks.groupBy(
            cohort_week.alias("cohortWeek"),
            "firstOpen.channelId",
            week_offset.alias("weekNo"),
        )
        .agg(count("*").alias("activeUsers"))
        .select(
            "cohortWeek",
            "channelId",
            "weekNo",
            cohort_size.alias("cohortUsers"),
            "activeUsers",
        )
        .withColumn("retention", col("activeUsers") / col("cohortUsers"))
    )


def acquisition_value(clicks: DataFrame, projection: DataFrame) -> DataFrame:
    """Compute user counts and total confirmed revenue per first-touch campaign from a pre-aggregated projection."""
    acquired_users = (
        _filter_timestamped_opens(clicks)
        .groupBy("userId")
        .agg(_first_open_agg()["campaignId"].alias("campaignId"))
    )
    return (
        acquired_users.join(aggregate_buyer_totals(projection), "userId", "left")
        .groupBy("campaignId")
        .agg(
            count("*").alias("userCount"),
            count("orderCount").alias("buyerCount"),
            count_if(col("orderCount") > 1).alias("repeatBuyers"),
            to_revenue_or_zero(sum_amounts()).alias("revenue"),
        )
        .withColumn("revenuePerUser", col("revenue") / col("userCount"))
    )
