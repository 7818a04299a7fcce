"""Sequence policy: attribute each purchase to exactly one session, based only on event order.

Opens and closes are matched like stack pushes and pops. A purchase is attributed to the first available of:

1. the latest open since the user's previous purchase that has not been matched by a close;
2. the session of the user's previous purchase, even if that session was closed;
3. a placeholder with no campaign or channel. Unmatched closes toggle it on and off, so it takes the event
   id of the last unmatched close if their count is odd, and that of the purchase otherwise.

This does not require collecting a user's events. Purchases split the history into segments (``stretch``),
and the running count of opens minus closes gives each event a stack ``depth``. The open in rule 1 is the
last one with the purchase's segment and depth, and the close in rule 3 is the first such close. The plan is
two scans with one aggregation between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, isnotnull, max_by, struct, when

from tapledger.functions.attributes import (
    is_attribution_event,
    is_session_boundary,
    is_event_type,
    repair_json_if_needed,
    with_id_columns,
)
from tapledger.functions.ordering import EVENT_TIEBREAKERS, nulls_last
from tapledger.operators.events.prepare import (
    collapse_simultaneous_events,
    filter_timestamped_events,
)
from tapledger.plans.running import (
    LastNonNull,
    Lag,
    RunningCount,
    RunningSum,
    PartitionSum,
)
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.schemas import (
    APP_CLOSE,
    APP_OPEN,
    EVENTS_SCHEMA,
    PURCHASE,
    conform_to_schema,
)


def attribute_by_sequence(clicks: DataFrame) -> DataFrame:
    """Return one row per purchase with a non-null id that remains after collapsing simultaneous events.

    The output has the event's ``userId``, ``eventTime`` and ``purchaseId``, and the attributed ``sessionId``,
    ``campaignId`` and ``channelId``. Null user ids are treated as a single user.
    """
    return scan_by_key(
        filter_timestamped_events(clicks), "userId", walk_sequence, sized_by=clicks
    )


def walk_sequence(
    events: DataFrame, scan: Scan, *, every_user: bool = False
) -> DataFrame:
    """Apply sequence attribution as a ``scan_by_key`` callback, which callers can extend with per-user steps.

    With ``every_user``, users without an attributed purchase are included with a null ``purchaseId``.
    """
    levels = aggregate_stack_levels(
        collapse_simultaneous_events(events), scan, every_user=every_user
    )
    return attribute_purchases_to_sessions(levels, scan, every_user=every_user)


def attribute_without_losses(events: DataFrame) -> DataFrame:
    """Attribute raw events like ``attribute_by_sequence``, avoiding its two sources of silent data loss.

    Attributes that are already a JSON object skip the repair that would corrupt them, and distinct events
    with the same timestamp are all kept. Only exact duplicates are removed.
    """

    def deduplicate_and_attribute(clicks: DataFrame, scan: Scan) -> DataFrame:
        return attribute_purchases_to_sessions(
            aggregate_stack_levels(_deduplicate_events(clicks, scan), scan), scan
        )

    timestamped_events = conform_to_schema(events, EVENTS_SCHEMA).filter(
        is_attribution_event() & col("eventTime").isNotNull()
    )
    return scan_by_key(
        with_id_columns(timestamped_events, repair_json_if_needed("attributes")),
        "userId",
        deduplicate_and_attribute,
    )


def _deduplicate_events(clicks: DataFrame, scan: Scan) -> DataFrame:
    """Remove exact duplicate events and drop the ``attributes`` column.

    Duplicates are adjacent in a sort order that extends that of ``aggregate_stack_levels``, so both steps share one
    sort. Unlike ``distinct``, a scan needs no per-task hash table of events and splits large accounts across tasks.
    """
    dedup_key = struct("eventTime", "eventId", "eventType", "attributes")
    with_previous = scan(
        clicks,
        ["eventTime", *nulls_last(*EVENT_TIEBREAKERS, "attributes")],
        previous=Lag(dedup_key),
    )
    return with_previous.filter(~dedup_key.eqNullSafe(col("previous"))).drop(
        "attributes", "previous"
    )


def aggregate_stack_levels(
    events: DataFrame, scan: Scan, *, every_user: bool = False
) -> DataFrame:
    """Aggregate timestamped session starts and purchases to one row per user, ``stretch`` and ``depth``.

    ``holder`` is the event, if any, whose session a purchase at that level would be attributed to.
    ``purchase`` is the purchase that ends the segment, if it is at that level. ``lastStretch`` and
    ``lastDepth`` are the user's final segment and depth. With ``every_user``, a user's first event always
    produces a row, even if both ``holder`` and ``purchase`` are null.
    """
    has_purchase_id = is_event_type(PURCHASE) & col("purchaseId").isNotNull()
    purchase_flag = has_purchase_id.cast("int")
    depth_change = (
        when(is_event_type(APP_OPEN), 1).when(is_event_type(APP_CLOSE), -1).otherwise(0)
    )
    with_depth = scan(
        events.filter(is_session_boundary() | has_purchase_id | every_user),
        ["eventTime", *nulls_last(*EVENT_TIEBREAKERS)],
        step=RunningCount(),
        purchases=RunningSum(purchase_flag),
        depth=RunningSum(depth_change),
        lastStretch=PartitionSum(purchase_flag),
        lastDepth=PartitionSum(depth_change),
    )
    segment_index = col("purchases") - purchase_flag
    is_placeholder = (
        is_event_type(APP_CLOSE) & (segment_index == 0) & (col("depth") % 2 != 0)
    )
    # Prefer the latest open, falling back to the earliest placeholder.
    priority = when(is_event_type(APP_OPEN), col("step")).when(
        is_placeholder, -col("step")
    )
    purchase = when(has_purchase_id, struct("eventId", "eventTime", "purchaseId"))
    return (
        with_depth.filter(
            ~is_event_type(APP_CLOSE)
            | is_placeholder
            | ((col("step") == 1) & every_user)
        )
        .groupBy(
            "userId",
            segment_index.alias("stretch"),
            "depth",
            "lastStretch",
            "lastDepth",
        )
        .agg(
            max_by(
                struct("eventId", "eventTime", "campaignId", "channelId"), priority
            ).alias("holder"),
            any_value(purchase, True).alias("purchase"),
        )
    )


def attribute_purchases_to_sessions(
    levels: DataFrame, scan: Scan, *, every_user: bool = False
) -> DataFrame:
    """Attribute each purchase from ``aggregate_stack_levels``; see ``walk_sequence`` for ``every_user``.

    The session is forward-filled as one struct, so a null campaign is never filled from an older session.
    """
    has_session_start = col("holder").isNotNull()
    session = struct(
        when(has_session_start, col("holder.eventId"))
        .otherwise(col("purchase.eventId"))
        .alias("sessionId"),
        col("holder.campaignId").alias("campaignId"),
        col("holder.channelId").alias("channelId"),
    )
    # The first predicate is implied by the second, but Spark can push it below the level aggregation
    # to skip users with no purchases.
    has_purchase = (col("stretch") < col("lastStretch")) & col("purchase").isNotNull()
    segment_session = when(has_session_start | (col("stretch") == 0), session)
    should_include = has_purchase | ((col("lastStretch") == 0) & every_user)
    attributions = scan(
        levels.filter(should_include), ["stretch"], session=LastNonNull(segment_session)
    )
    return attributions.select(
        "userId", "purchase.eventTime", "purchase.purchaseId", "session.*"
    )


def filter_relevant_levels(levels: DataFrame) -> DataFrame:
    """Keep the stack levels needed by ``attribute_purchases_to_sessions`` or ``get_pending_sessions``.

    Spark pushes the first filter below the level aggregation, which skips closed sessions that have no
    subsequent purchase.
    """
    is_segment_complete = col("stretch") < col("lastStretch")
    return levels.filter(
        is_segment_complete | (col("depth") <= col("lastDepth"))
    ).filter(~is_segment_complete | isnotnull("purchase"))


def get_pending_sessions(levels: DataFrame) -> DataFrame:
    """Return the still-open sessions started since each user's last purchase, from ``aggregate_stack_levels`` output."""
    is_pending = (col("stretch") == col("lastStretch")) & (
        col("depth") <= col("lastDepth")
    )
    return (
        levels.filter(is_pending & col("holder").isNotNull())
        .select("userId", "holder.*")
        .withColumnRenamed("eventId", "sessionId")
    )
