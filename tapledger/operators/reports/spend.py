"""Return on ad spend (ROAS) reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, zeroifnull

from tapledger.functions.money import to_amount, to_revenue_or_zero, sum_amounts
from tapledger.operators.attribution.projection import confirmed_purchases, weighted
from tapledger.plans.stacking import union_with_source
from tapledger.schemas import CAMPAIGN_SPEND_SCHEMA, conform_to_schema


def return_on_spend(projection: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute confirmed sales, spend, revenue and ROAS per campaign, channel and UTC day with sales or spend.

    Charges are deduplicated. A null campaign, channel or date is treated as its own group, and
    ``returnOnSpend`` is null unless spend net of refunds is positive.
    """
    charges = (
        conform_to_schema(spend, CAMPAIGN_SPEND_SCHEMA)
        .distinct()
        .withColumn("charged", to_amount("cost"))
    )
    sales = confirmed_purchases(weighted(projection))
    return (
        union_with_source(
            charges=charges,
            sales=sales.select(
                "campaignId", "channelId", "purchaseDate", "purchaseRows", "amount"
            ),
        )
        .groupBy(
            "campaignId",
            "channelId",
            coalesce("spendDate", "purchaseDate").alias("reportDate"),
        )
        .agg(
            zeroifnull(F.sum("purchaseRows")).alias("purchaseRows"),
            to_revenue_or_zero(sum_amounts("charged")).alias("spend"),
            to_revenue_or_zero(sum_amounts()).alias("revenue"),
        )
        .withColumn(
            "returnOnSpend", when(col("spend") > 0, col("revenue") / col("spend"))
        )
    )
