"""Channel reports per campaign. Unconfirmed purchases are included, and the smallest channel ID breaks ties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
    when,
)

from tapledger.functions.money import to_revenue_or_zero, sum_amounts
from tapledger.operators.attribution.projection import weighted

# Indexed by Spark's grouping ID over (campaignId, channelId).
GRAINS = ("campaign_channel", "campaign", "channel", "total")


def _row_number_by_count(count_col: str) -> Column:
    count_desc_window = Window.partitionBy("campaignId").orderBy(
        desc(count_col), asc_nulls_last("channelId")
    )
    return row_number().over(count_desc_window)


def channel_engagement(projection: DataFrame) -> DataFrame:
    """Rank each campaign's channels by ``uniqSessionCount``, without ties or gaps.

    Despite its established name, that column counts the projection rows that have a session, so a session
    with two purchases counts twice. ``top_channels_by_sessions`` counts distinct sessions.
    """
    return (
        weighted(projection)
        .groupBy("campaignId", "channelId")
        .agg(F.sum("sessionRows").alias("uniqSessionCount"))
        .withColumn("channelRate", _row_number_by_count("uniqSessionCount"))
    )


def top_channels(projection: DataFrame) -> DataFrame:
    """Return exactly one row per campaign: the channel with the most attributed purchase rows."""
    top_ranked = channel_engagement(projection).filter(col("channelRate") == 1)
    return top_ranked.select("channelId", "campaignId", "channelRate")


def top_channels_by_sessions(projection: DataFrame) -> DataFrame:
    """Return each campaign's top channel by distinct converting sessions, flagged if ``top_channels`` differs."""
    return (
        weighted(projection)
        .groupBy("campaignId", "channelId")
        .agg(
            count_distinct("sessionId").alias("sessionCount"),
            F.sum("sessionRows").alias("rowCount"),
        )
        .withColumns(
            {
                "place": _row_number_by_count("sessionCount"),
                "winnerChanged": _row_number_by_count("rowCount") > 1,
            }
        )
        .filter(col("place") == 1)
        .select("campaignId", "channelId", "sessionCount", "winnerChanged")
    )


def campaign_channel_totals(projection: DataFrame) -> DataFrame:
    """Compute row count, distinct orders, confirmation rate and revenue at each of the four ``GRAINS``."""
    is_confirmed = col("isConfirmed")
    confirmed_row_count = F.sum(when(is_confirmed, col("purchaseRows")).otherwise(0))
    return (
        weighted(projection)
        .cube("campaignId", "channelId")
        .agg(
            get(lit(list(GRAINS)), grouping_id().cast("int")).alias("grain"),
            F.sum("purchaseRows").alias("purchaseRows"),
            count_distinct("purchaseId").alias("orderCount"),
            (confirmed_row_count / F.sum("purchaseRows")).alias("confirmedShare"),
            to_revenue_or_zero(sum_amounts(when(is_confirmed, col("amount")))).alias(
                "revenue"
            ),
        )
        .select(
            "grain",
            "campaignId",
            "channelId",
            "purchaseRows",
            "orderCount",
            "confirmedShare",
            "revenue",
        )
    )
