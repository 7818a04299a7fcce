"""Event delivery audits: completeness, ordering and id uniqueness."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from tapledger.functions.attributes import is_event_type
from tapledger.functions.times import (
    to_micros,
    micros_between,
    seconds_between,
    utc_date,
)
from tapledger.plans.running import RunningMax
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.schemas import APP_CLOSE, APP_OPEN, EVENTS_SCHEMA

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def session_boundary_audit(boundaries: DataFrame) -> DataFrame:
    """Find users with unpaired opens or closes in ``session_boundaries`` output.

    ``nestedOpens`` counts opens that follow an open, ``strayCloses`` counts closes that come first or follow a
    close, and ``lostOpens`` counts even-numbered opens, for which the interval policy creates no session.
    """
    is_open = is_event_type(APP_OPEN)
    is_close = is_event_type(APP_CLOSE)
    next_is_same_type = col("nextType") == col("eventType")
    return (
        boundaries.groupBy("userId")
        .agg(
            count_if(is_open).alias("openCount"),
            count_if(is_close).alias("closeCount"),
            count_if(is_open & next_is_same_type).alias("nestedOpens"),
            (
                count_if(is_close & next_is_same_type)
                + count_if(is_close & (col("num") == 1))
            ).alias("strayCloses"),
            count_if(is_open & (col("num") % 2 == 0)).alias("lostOpens"),
            bool_or(is_open & col("nextType").isNull()).alias("endsOpen"),
        )
        .filter((col("nestedOpens") > 0) | (col("strayCloses") > 0) | col("endsOpen"))
    )


def arrival_order_audit(events: DataFrame) -> DataFrame:
    """Count null-timestamp, late, future-dated and out-of-order events per UTC received date.

    An event is out of order if a later event from the same user was received strictly earlier.
    """

    def with_max_event_time(user_events: DataFrame, scan: Scan) -> DataFrame:
        # Break receivedAt ties by eventTime, so rows received together never flag each other as out of order.
        return scan(
            user_events,
            ["receivedAt", "eventTime"],
            latest=RunningMax(col("eventTime")),
        )

    delay_micros = micros_between("eventTime", "receivedAt")
    is_out_of_order = col("userId").isNotNull() & (col("latest") > col("eventTime"))
    return (
        scan_by_key(
            events.select("userId", "eventTime", "receivedAt"),
            "userId",
            with_max_event_time,
            time="receivedAt",
        )
        .groupBy(utc_date("receivedAt").alias("receivedDate"))
        .agg(
            count("*").alias("eventCount"),
            count_if(col("eventTime").isNull()).alias("untimedCount"),
            count_if(delay_micros > to_micros(LATE_ARRIVAL_THRESHOLD)).alias(
                "lateCount"
            ),
            count_if(delay_micros < 0).alias("aheadCount"),
            F.max(seconds_between("eventTime", "receivedAt")).alias("maxDelaySeconds"),
            count_if(is_out_of_order).alias("outOfOrderCount"),
        )
    )


def event_id_conflicts(events: DataFrame) -> DataFrame:
    """Find event ids shared by multiple distinct events. Exact duplicates are not treated as conflicts."""
    return (
        events.filter(col("eventId").isNotNull())
        .groupBy(*EVENTS_SCHEMA.names)
        .agg(count("*").alias("deliveries"))
        .groupBy("eventId")
        .agg(
            F.sum("deliveries").alias("deliveryCount"),
            count("*").alias("eventCount"),
            count_if(is_event_type(APP_OPEN)).alias("openCount"),
            F.min("eventTime").alias("firstTime"),
            F.max("eventTime").alias("lastTime"),
        )
        .filter(col("eventCount") > 1)
    )
