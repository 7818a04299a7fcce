"""Interval policy: attribute a purchase to every session frame of the same user that contains it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from tapledger.functions.attributes import is_session_boundary, is_event_type
from tapledger.operators.events.prepare import attribution_events
from tapledger.operators.sessions.frames import interleaved_order
from tapledger.plans.joins import many_to_many_join
from tapledger.plans.lineage import materialize
from tapledger.plans.running import LastNonNull, RunningCount, PartitionSum
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.schemas import APP_OPEN, PURCHASE


def attribute_by_interval(clicks: DataFrame) -> DataFrame:
    """Return one row per purchase event and containing session frame, with inclusive frame bounds.

    The output has the event's ``userId``, ``eventTime`` and ``purchaseId``, and the frame's ``sessionId``,
    ``campaignId`` and ``channelId``. Frames missing a user, id, start or end match no purchases.

    A range join would compare every purchase of a user with every frame of that user. Frames can share
    endpoints but never otherwise overlap, so a scan finds the one frame open just before the purchase
    timestamp, and an equi-join finds the frames that start exactly at that timestamp.
    """
    marked_events = materialize(
        scan_by_key(
            filter_interval_events(clicks), "userId", _mark_open_frames, sized_by=clicks
        )
    )
    purchases = marked_events.filter("isPurchase")
    frame_starts = marked_events.filter(~col("isPurchase")).select(
        "userId", "eventTime", "frame"
    )
    open_frame_matches = purchases.filter(col("frame").isNotNull())
    start_time_matches = many_to_many_join(
        frame_starts, purchases.drop("frame"), ["userId", "eventTime"]
    )
    attributions = open_frame_matches.unionByName(start_time_matches)
    return attributions.select("userId", "eventTime", "purchaseId", "frame.*").drop(
        "startTime"
    )


def filter_interval_events(clicks: DataFrame) -> DataFrame:
    """Keep events relevant to the policy, including null-timestamp boundaries, which shift the numbering."""
    return attribution_events(clicks).filter(
        isnotnull("userId") & (is_session_boundary() | isnotnull("eventTime"))
    )


def _mark_open_frames(events: DataFrame, scan: Scan) -> DataFrame:
    """Return purchases with the frame open just before each, plus frames starting at a purchase timestamp."""
    frame_start = struct(
        when(is_event_type(APP_OPEN), col("eventId")).alias("sessionId"),
        "campaignId",
        "channelId",
        col("eventTime").alias("startTime"),
    )
    marked_events = scan(
        events,
        interleaved_order(),
        num=RunningCount(is_session_boundary()),
        boundaries=PartitionSum(is_session_boundary().cast("int")),
        latest=LastNonNull(when(is_session_boundary(), frame_start)),
        purchaseTime=LastNonNull(when(is_event_type(PURCHASE), col("eventTime"))),
    )
    in_frame = (
        (col("num") % 2 == 1)
        & (col("num") < col("boundaries"))
        & col("latest.sessionId").isNotNull()
        & col("latest.startTime").isNotNull()
    )
    return marked_events.filter(
        is_event_type(PURCHASE) | (in_frame & (col("purchaseTime") == col("eventTime")))
    ).select(
        "userId",
        "eventTime",
        "purchaseId",
        is_event_type(PURCHASE).alias("isPurchase"),
        when(in_frame, col("latest")).alias("frame"),
    )
