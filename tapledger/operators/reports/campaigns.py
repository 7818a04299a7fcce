"""Campaign reports based on confirmed revenue. A null campaign ID is treated as its own group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rank, trunc, try_divide, unix_date, when
from pyspark.sql.window import WindowSpec

from tapledger.functions.money import (
    to_revenue,
    revenue_difference,
    to_revenue_or_zero,
    amount_sort_keys,
    sum_amounts,
)
from tapledger.operators.attribution.projection import confirmed_purchases, weighted

DEFAULT_MAX_RANK = 10


def aggregate_confirmed_purchases(
    projection: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Sum ``purchaseRows`` and the exact ``amount`` of confirmed purchases per group."""
    return (
        confirmed_purchases(weighted(projection))
        .groupBy(*group_cols)
        .agg(F.sum("purchaseRows").alias("purchaseRows"), sum_amounts().alias("amount"))
    )


def rank_by_revenue(*partition_cols: str) -> Column:
    """Rank by descending ``amount`` within each partition. Ties share a rank and leave gaps; nulls rank last."""
    return rank().over(_amount_desc_window(*partition_cols))


def _amount_desc_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        *(key.desc_nulls_last() for key in amount_sort_keys())
    )


def _revenue_column() -> Column:
    return to_revenue().alias("revenue")


def campaign_revenue(projection: DataFrame) -> DataFrame:
    """Return revenue per campaign with confirmed purchases. Revenue is null if none of them has a cost."""
    return aggregate_confirmed_purchases(projection, "campaignId").select(
        "campaignId", _revenue_column()
    )


def top_campaigns(projection: DataFrame, max_rate: int = DEFAULT_MAX_RANK) -> DataFrame:
    """Return campaigns ranked ``max_rate`` or better by confirmed revenue, including ties at the cutoff."""
    return (
        aggregate_confirmed_purchases(projection, "campaignId")
        .select("campaignId", _revenue_column(), rank_by_revenue().alias("rate"))
        .filter(col("rate") <= max_rate)
    )


def campaign_revenue_rank(projection: DataFrame) -> DataFrame:
    """Rank all campaigns and compute each one's revenue share and cumulative share, including ties."""
    total_revenue = to_revenue(
        sum_amounts(
            over=_amount_desc_window().rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
    )
    cumulative_revenue = when(
        to_revenue().isNotNull(), to_revenue(sum_amounts(over=_amount_desc_window()))
    )
    return aggregate_confirmed_purchases(projection, "campaignId").select(
        "campaignId",
        "purchaseRows",
        _revenue_column(),
        rank_by_revenue().alias("rate"),
        try_divide(to_revenue(), total_revenue).alias("revenueShare"),
        try_divide(cumulative_revenue, total_revenue).alias("cumulativeShare"),
    )


def daily_campaign_revenue(projection: DataFrame) -> DataFrame:
    """Return daily, rolling 7-day and cumulative confirmed revenue per campaign and UTC day with a purchase."""
    date_window = Window.partitionBy("campaignId").orderBy(unix_date("purchaseDate"))
    return (
        aggregate_confirmed_purchases(projection, "campaignId", "purchaseDate")
        .filter(col("purchaseDate").isNotNull())
        .select(
            "campaignId",
            "purchaseDate",
            "purchaseRows",
            to_revenue_or_zero("amount").alias("revenue"),
            to_revenue_or_zero(sum_amounts(over=date_window.rangeBetween(-6, 0))).alias(
                "revenue7d"
            ),
            to_revenue_or_zero(sum_amounts(over=date_window)).alias("revenueToDate"),
        )
    )


def weekly_top_campaigns(
    projection: DataFrame, max_rate: int = DEFAULT_MAX_RANK
) -> DataFrame:
    """Return the top campaigns per UTC week, with their rank among all campaigns in the previous week."""
    previous_week_window = (
        Window.partitionBy("campaignId")
        .orderBy(unix_date("weekStart"))
        .rangeBetween(-7, -7)
    )
    return (
        aggregate_confirmed_purchases(
            projection, trunc("purchaseDate", "week").alias("weekStart"), "campaignId"
        )
        .filter(col("weekStart").isNotNull())
        .select(
            "weekStart",
            "campaignId",
            _revenue_column(),
            rank_by_revenue("weekStart").alias("rate"),
        )
        .withColumn("previousRate", F.min("rate").over(previous_week_window))
        .filter(col("rate") <= max_rate)
    )


def restated_campaign_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each campaign's revenue and rank across two projections and compute the revenue change."""
    totals = (
        aggregate_confirmed_purchases(before, "campaignId")
        .withColumn("restated", lit(False))
        .unionByName(
            aggregate_confirmed_purchases(after, "campaignId").withColumn(
                "restated", lit(True)
            )
        )
        .withColumn("rate", rank_by_revenue("restated"))
    )

    def pivot_value(column: str, restated: bool) -> Column:
        return F.max(when(col("restated") == restated, col(column)))

    return totals.groupBy("campaignId").agg(
        to_revenue(pivot_value("amount", False)).alias("revenueBefore"),
        pivot_value("rate", False).alias("rateBefore"),
        to_revenue(pivot_value("amount", True)).alias("revenueAfter"),
        pivot_value("rate", True).alias("rateAfter"),
        revenue_difference(
            pivot_value("amount", True), pivot_value("amount", False)
        ).alias("revenueChange"),
    )
