"""Audience overlap between campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from tapledger.functions.attributes import filter_by_id_presence
from tapledger.functions.filters import not_null
from tapledger.plans.hot_keys import repartition_for_fanout

# Number of campaigns from one basket that are expanded into pairs per block.
_BLOCK_SIZE = 64


def count_co_occurrences(user_campaigns: DataFrame) -> DataFrame:
    """Count exact ``sharedUsers`` per pair ``campaignA <= campaignB`` from ``userId`` and ``campaignId`` rows.

    This avoids a self-join on users or events. Each user is aggregated map-side into a basket of distinct
    campaigns, identical baskets are grouped, and their contributions to the co-occurrence matrix are summed
    before the shuffle. A basket never produces more pairs than the result has rows, and large baskets are
    split into blocks that are distributed across tasks.
    """
    blocks = (
        user_campaigns.groupBy("userId")
        .agg(sort_array(collect_set("campaignId")).alias("basket"))
        .groupBy("basket")
        .agg(count("*").alias("users"))
        .withColumn(
            "offset", explode(sequence(lit(1), size("basket"), lit(_BLOCK_SIZE)))
        )
        .select("users", F.slice("basket", col("offset"), size("basket")).alias("tail"))
    )
    paired_campaigns = F.slice("tail", col("place") + 1, size("tail"))
    return (
        repartition_for_fanout(blocks, "tail")
        .select(
            "*", posexplode(F.slice("tail", 1, _BLOCK_SIZE)).alias("place", "campaignA")
        )
        .select("users", "campaignA", explode(paired_campaigns).alias("campaignB"))
        .groupBy("campaignA", "campaignB")
        .agg(F.sum("users").alias("sharedUsers"))
    )


def audience_overlap(user_campaigns: DataFrame) -> DataFrame:
    """Compute audience sizes and the Jaccard index for each pair of distinct campaigns that share a user."""
    audience_size = F.max(
        when(col("campaignA") == col("campaignB"), col("sharedUsers"))
    )
    union_size = col("usersA") + col("usersB") - col("sharedUsers")
    return (
        count_co_occurrences(user_campaigns)
        .select(
            "campaignA",
            "campaignB",
            audience_size.over(Window.partitionBy("campaignA")).alias("usersA"),
            audience_size.over(Window.partitionBy("campaignB")).alias("usersB"),
            "sharedUsers",
        )
        .filter(col("campaignA") != col("campaignB"))
        .withColumn("overlapShare", col("sharedUsers") / union_size)
    )


def campaign_audience_overlap(clicks: DataFrame) -> DataFrame:
    """Compute ``audience_overlap`` for the users who ever opened the app through each campaign."""
    return audience_overlap(
        filter_by_id_presence(clicks, "campaignId").filter(not_null("userId"))
    )
