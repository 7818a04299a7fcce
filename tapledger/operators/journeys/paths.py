"""Journeys: the channel touches between a user's consecutive purchases.

A *touch* is an open with a channel and a *conversion* is a purchase event with an id. Each conversion ends
a journey, and touches with no subsequent conversion form a final, unconverted journey.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    try_divide,
    when,
)

from tapledger.functions.attributes import filter_by_id_presence, is_event_type
from tapledger.functions.filters import not_null
from tapledger.functions.ordering import nulls_last, collect_ordered_list
from tapledger.plans.running import Lead, Lag, RunningCount
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.schemas import CLICKS_SCHEMA, PURCHASE

PATH_SEPARATOR = " > "


def is_touch() -> Column:
    """Return whether a journey step is a touch rather than a conversion."""
    return not_null("channelId")


def journey_steps(clicks: DataFrame) -> DataFrame:
    """Return one row per touch or conversion, with its ``journeyNo``, per-user ``step`` and lag/lead columns.

    ``previousChannel`` is null on a journey's first touch and ``nextChannel`` on its last, where
    ``nextPurchase`` indicates whether the journey converts. On equal timestamps touches sort before
    conversions. Resent events are deduplicated.
    """

    def add_step_columns(events: DataFrame, scan: Scan) -> DataFrame:
        return scan(
            events.distinct().drop("attributes"),
            [
                "eventTime",
                is_event_type(PURCHASE),
                *nulls_last("eventId", "campaignId", "channelId", "purchaseId"),
            ],
            step=RunningCount(),
            conversions=RunningCount(~is_touch()),
            previousChannel=Lag(col("channelId")),
            nextChannel=Lead(col("channelId")),
            nextPurchase=Lead(col("purchaseId")),
        )

    valid_clicks = clicks.select(*CLICKS_SCHEMA.names).filter(
        not_null("userId", "eventTime")
    )
    return (
        scan_by_key(
            filter_by_id_presence(valid_clicks, "channelId", "purchaseId"),
            "userId",
            add_step_columns,
            sized_by=valid_clicks,
        )
        .withColumn("journeyNo", col("conversions") + is_touch().cast("int"))
        .drop("conversions", "eventId", "eventType")
    )


def purchase_journeys(steps: DataFrame) -> DataFrame:
    """Return one row per journey, with its purchase id (if any), end time and ordered channels."""
    journeys = steps.groupBy("userId", "journeyNo").agg(
        F.max("purchaseId").alias("purchaseId"),
        F.max("eventTime").alias("endTime"),
        collect_ordered_list(col("channelId"), by="step").alias("channels"),
    )
    return journeys.withColumn("journeyNo", col("journeyNo").cast("int"))


def conversion_paths(steps: DataFrame) -> DataFrame:
    """Count journeys and conversions per full channel path, collapsing consecutive repeats of a channel."""
    changed_channel = when(
        ~col("channelId").eqNullSafe(col("previousChannel")), col("channelId")
    )
    journeys = (
        steps.filter(is_touch())
        .groupBy("userId", "journeyNo")
        .agg(
            array_join(
                collect_ordered_list(changed_channel, by="step"), PATH_SEPARATOR
            ).alias("channelPath"),
            count("nextPurchase").alias("converted"),
            count("*").alias("touches"),
        )
    )
    return journeys.groupBy("channelPath").agg(
        count("*").alias("journeyCount"),
        F.sum("converted").alias("conversions"),
        avg("converted").alias("conversionRate"),
        avg("touches").alias("meanTouches"),
    )


def channel_assists(steps: DataFrame) -> DataFrame:
    """Count the converted journeys that each channel began, assisted (any touch but the last) and closed.

    ``assistRatio`` (assisted / closed) is high for channels that last-touch attribution undervalues, and
    null for those that never close a journey.
    """
    roles = (
        steps.filter(is_touch())
        .groupBy("userId", "journeyNo", "channelId")
        .agg(
            bool_or(isnull("previousChannel")).alias("began"),
            bool_or(not_null("nextChannel")).alias("assisted"),
            bool_or(not_null("nextPurchase")).alias("closed"),
        )
    )
    return (
        roles.withColumn(
            "converted",
            bool_or("closed").over(Window.partitionBy("userId", "journeyNo")),
        )
        .filter(col("converted"))
        .groupBy("channelId")
        .agg(*(count_if(role).alias(role) for role in ("began", "assisted", "closed")))
        .withColumn("assistRatio", try_divide("assisted", "closed"))
    )
