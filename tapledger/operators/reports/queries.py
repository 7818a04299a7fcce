"""Marketing report queries over the tables in a data directory, using the interval attribution policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.attribution.queries import folded_projection
from tapledger.operators.reports import (
    campaigns,
    channels,
    spend,
    stability,
    statements,
)
from tapledger.sources.tables import (
    read_campaign_spend,
    read_clickstream,
    read_purchases,
)


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed revenue per campaign, unranked."""
    return campaigns.campaign_revenue(folded_projection(spark, data_dir))


def top_campaigns(
    spark: SparkSession, data_dir: str, max_rate: int = campaigns.DEFAULT_MAX_RANK
) -> DataFrame:
    """Return the top campaigns by confirmed revenue (ten by default), including ties at the cutoff."""
    return campaigns.top_campaigns(folded_projection(spark, data_dir), max_rate)


def top_campaigns_sql(
    spark: SparkSession, data_dir: str, max_rate: int = campaigns.DEFAULT_MAX_RANK
) -> DataFrame:
    """Run the campaign report in SQL over the named pipeline stages."""
    stages = statements.job_stages(
        read_clickstream(spark, data_dir), read_purchases(spark, data_dir)
    )
    return statements.run_sql(statements.TOP_CAMPAIGNS_SQL, stages, max_rate=max_rate)


def campaign_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all campaigns by confirmed revenue, with individual and cumulative revenue shares."""
    return campaigns.campaign_revenue_rank(folded_projection(spark, data_dir))


def daily_campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, rolling 7-day and cumulative confirmed revenue per campaign."""
    return campaigns.daily_campaign_revenue(
        folded_projection(spark, data_dir, "purchaseDate")
    )


def weekly_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten campaigns with their rank in the previous week."""
    return campaigns.weekly_top_campaigns(
        folded_projection(spark, data_dir, "purchaseDate")
    )


def top_campaigns_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's revenue standard error and probability of ranking in the top ten."""
    return stability.top_campaigns_stability(folded_projection(spark, data_dir))


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's channel with the most attributed purchase rows."""
    return channels.top_channels(folded_projection(spark, data_dir))


def top_channels_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the channel report in SQL over the purchase projection."""
    return statements.top_channels_sql(folded_projection(spark, data_dir))


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attributed purchase rows per campaign and channel, and rank the channels within each campaign."""
    return channels.channel_engagement(folded_projection(spark, data_dir))


def top_channels_by_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top channel by distinct converting sessions, flagged if not also top by row count."""
    return channels.top_channels_by_sessions(
        folded_projection(spark, data_dir, "sessionId")
    )


def campaign_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, confirmation rate and revenue by campaign and channel, with subtotals and a grand total."""
    return channels.campaign_channel_totals(folded_projection(spark, data_dir))


def campaign_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confirmed revenue per unit of ad spend for each campaign, channel and day."""
    sales = folded_projection(spark, data_dir, "purchaseDate")
    return spend.return_on_spend(sales, read_campaign_spend(spark, data_dir))
