"""In-session activity: the session fact table, conversion funnel, session duration and time to purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from tapledger.functions.attributes import is_session_boundary, is_event_type
from tapledger.functions.filters import not_null
from tapledger.functions.times import seconds_between
from tapledger.operators.sessions.frames import (
    BOUNDARY_COLUMNS,
    interleaved_order,
    is_frame_start,
)
from tapledger.plans.running import LastNonNull, RunningCount
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.schemas import PURCHASE, SEARCH_PRODUCT, VIEW_PRODUCT_DETAILS

ACTION_COUNTS = {
    "searchCount": SEARCH_PRODUCT,
    "viewCount": VIEW_PRODUCT_DETAILS,
    "purchaseCount": PURCHASE,
}
SESSION_COLUMNS = (
    "userId",
    "num",
    "sessionId",
    "campaignId",
    "channelId",
    "startTime",
    "endTime",
)


def session_activity(clicks: DataFrame) -> DataFrame:
    """Summarize actions into one row per session frame with a non-null user, ID, start and end.

    Both bounds are inclusive, so an action at a timestamp shared by adjacent frames counts in each. The output
    has the ``ACTION_COUNTS`` columns plus ``firstPurchase``, ``lastPurchase`` and ``firstSearchedView``, the time of
    the first product view at or after the session's first search.
    """
    user_clicks = clicks.filter(not_null("userId"))
    action_counts = (
        user_clicks.filter(
            is_event_type(*ACTION_COUNTS.values()) & not_null("eventTime")
        )
        .groupBy("userId", "eventTime")
        .agg(
            *(
                count_if(is_event_type(event_type)).alias(name)
                for name, event_type in ACTION_COUNTS.items()
            )
        )
    )
    boundaries = user_clicks.filter(is_session_boundary()).select(*BOUNDARY_COLUMNS)
    timeline = boundaries.unionByName(action_counts, allowMissingColumns=True)
    return scan_by_key(timeline, "userId", _summarize_frames, sized_by=clicks)


def _summarize_frames(timeline: DataFrame, scan: Scan) -> DataFrame:
    """Aggregate boundaries and per-timestamp action counts into session frames.

    Actions sort before boundaries with the same timestamp. They count toward the frame that is already
    open, and are forward-filled into each frame that starts at that timestamp.
    """
    event_time = col("eventTime")
    annotated = scan(
        timeline,
        interleaved_order(),
        num=RunningCount(is_session_boundary()),
        boundaryTime=LastNonNull(when(is_session_boundary(), event_time)),
        searchTime=LastNonNull(when(col("searchCount") > 0, event_time)),
        actions=LastNonNull(
            when(col("eventType").isNull(), struct("eventTime", *ACTION_COUNTS))
        ),
    )
    is_in_frame = col("num") % 2 == 1
    actions = when(
        is_in_frame & (col("actions.eventTime") == event_time), col("actions")
    )
    purchase_time = when(actions["purchaseCount"] > 0, event_time)
    is_view_after_search = (actions["viewCount"] > 0) & (
        col("searchTime") >= col("boundaryTime")
    )
    open_event = struct(
        col("eventId").alias("sessionId"),
        "campaignId",
        "channelId",
        event_time.alias("startTime"),
    )
    return (
        annotated.filter(is_in_frame | is_session_boundary())
        .groupBy(
            "userId",
            when(is_in_frame, col("num")).otherwise(col("num") - 1).alias("frame"),
        )
        .agg(
            any_value(when(is_frame_start(), open_event), True).alias("opening"),
            F.max(when(~is_in_frame, event_time)).alias("endTime"),
            *(zeroifnull(F.sum(actions[name])).alias(name) for name in ACTION_COUNTS),
            F.min(when(is_view_after_search, event_time)).alias("firstSearchedView"),
            F.min(purchase_time).alias("firstPurchase"),
            F.max(purchase_time).alias("lastPurchase"),
        )
        .select("*", "opening.*", col("frame").cast("int").alias("num"))
        .filter(not_null("sessionId", "startTime", "endTime"))
        .select(
            *SESSION_COLUMNS,
            *ACTION_COUNTS,
            "firstSearchedView",
            "firstPurchase",
            "lastPurchase",
        )
    )


def session_facts(activity: DataFrame) -> DataFrame:
    """Return the duration and action counts of every complete session, with or without a purchase."""
    duration = seconds_between("startTime", "endTime").alias("durationSeconds")
    return activity.select(*SESSION_COLUMNS, duration, *ACTION_COUNTS)


def campaign_funnel(activity: DataFrame) -> DataFrame:
    """Count sessions at each funnel step (search, view, purchase) and all conversions, per campaign and channel."""
    return (
        activity.groupBy("campaignId", "channelId")
        .agg(
            count("*").alias("sessionCount"),
            count_if(col("searchCount") > 0).alias("searched"),
            count("firstSearchedView").alias("viewed"),
            count_if(col("lastPurchase") >= col("firstSearchedView")).alias(
                "purchased"
            ),
            count("lastPurchase").alias("converted"),
        )
        .withColumn("conversionRate", col("converted") / col("sessionCount"))
    )


def time_to_purchase(activity: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of seconds from open to first purchase per channel.

    Quantiles are computed from a histogram with one-second buckets, whose size does not grow with
    the number of sessions.
    """
    histogram = (
        activity.filter(not_null("firstPurchase"))
        .groupBy(
            "channelId", seconds_between("startTime", "firstPurchase").alias("wait")
        )
        .agg(count("*").alias("sessions"))
    )
    channel_window = Window.partitionBy("channelId")
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum("sessions").over(channel_window.orderBy("wait")),
            "total": F.sum("sessions").over(channel_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("total") * percent, col("wait")))

    return cumulative_histogram.groupBy("channelId").agg(
        F.sum("sessions").alias("sessionCount"),
        (F.sum(col("wait") * col("sessions").cast("double")) / F.sum("sessions")).alias(
            "meanSeconds"
        ),
        percentile(50).alias("medianSeconds"),
        percentile(90).alias("p90Seconds"),
    )


def approx_session_length_quantiles(
    frames: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 duration of complete sessions per campaign, with relative rank error ``1 / accuracy``."""
    quantiles = percentile_approx(
        seconds_between("startTime", "endTime"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        frames.filter(not_null("userId", "sessionId", "startTime", "endTime"))
        .groupBy("campaignId")
        .agg(
            count("*").alias("sessionCount"),
            quantiles[0].alias("p50Seconds"),
            quantiles[1].alias("p90Seconds"),
            quantiles[2].alias("p99Seconds"),
        )
    )
