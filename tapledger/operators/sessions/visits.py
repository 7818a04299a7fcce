"""Gap-based sessionization and event transitions, which do not rely on open and close events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, when

from tapledger.functions.attributes import is_event_type
from tapledger.functions.filters import not_null
from tapledger.functions.ordering import OPEN_TIEBREAKERS, nulls_last, sort_key_struct
from tapledger.functions.times import to_micros, micros_between, period_number
from tapledger.plans.running import Lead
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.schemas import APP_OPEN, PURCHASE

VISIT_GAP = timedelta(minutes=30)


def inactivity_sessions(clicks: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return one row per visit: a user's consecutive events at most ``gap`` (in whole seconds) apart.

    Campaign and channel come from the visit's first open. Events in a time bucket of length ``gap`` always
    belong to the same visit, so they are pre-aggregated per user and bucket. The window that merges buckets
    into visits then processes at most one row per bucket, regardless of the user's event volume.
    """
    time_buckets = (
        clicks.filter(not_null("userId", "eventTime"))
        .groupBy("userId", period_number("eventTime", gap))
        .agg(
            F.min("eventTime").alias("startTime"),
            F.max("eventTime").alias("endTime"),
            count("*").alias("eventCount"),
            count_if(is_event_type(APP_OPEN)).alias("openCount"),
            count_if(is_event_type(PURCHASE)).alias("purchaseCount"),
            F.min(
                when(
                    is_event_type(APP_OPEN),
                    sort_key_struct("eventTime", *OPEN_TIEBREAKERS),
                )
            ).alias("firstOpen"),
        )
    )
    user_window = Window.partitionBy("userId").orderBy("startTime")
    idle_micros = micros_between(lag("endTime").over(user_window), "startTime")
    return (
        time_buckets.withColumn("afterPause", idle_micros > to_micros(gap))
        .withColumn("visit", count_if("afterPause").over(user_window))
        .groupBy("userId", "visit")
        .agg(
            F.min("startTime").alias("startTime"),
            F.max("endTime").alias("endTime"),
            *(
                F.sum(name).alias(name)
                for name in ("eventCount", "openCount", "purchaseCount")
            ),
            *(
                F.min("firstOpen")[name].alias(name)
                for name in ("campaignId", "channelId")
            ),
        )
        .drop("visit")
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """Compute the frequency and mean time gap of transitions between event types, after deduplicating events."""

    def pair_with_next(df: DataFrame, scan: Scan) -> DataFrame:
        return scan(
            df.distinct(),
            ["eventTime", *nulls_last("eventId", "eventType")],
            toType=Lead(col("eventType")),
            nextTime=Lead(col("eventTime")),
        )

    required_cols = ("userId", "eventTime", "eventType")
    valid_events = events.filter(not_null(*required_cols)).select(
        *required_cols, "eventId"
    )
    outgoing_count = F.sum("transitionCount").over(Window.partitionBy("fromType"))
    return (
        scan_by_key(valid_events, "userId", pair_with_next)
        .filter(not_null("toType"))
        .groupBy(col("eventType").alias("fromType"), "toType")
        .agg(
            count("*").alias("transitionCount"),
            avg(micros_between("eventTime", "nextTime") / 1e6).alias("meanGapSeconds"),
        )
        .withColumn("transitionShare", col("transitionCount") / outgoing_count)
        .select(
            "fromType", "toType", "transitionCount", "transitionShare", "meanGapSeconds"
        )
    )
