"""Last-touch attribution: an as-of join of purchases to campaign opens, implemented as one ordered scan."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_first, struct, when

from tapledger.functions.attributes import is_event_type
from tapledger.functions.ordering import OPEN_TIEBREAKERS
from tapledger.functions.times import to_micros, micros_between
from tapledger.plans.running import LastNonNull
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.schemas import APP_OPEN, NARROW_CLICKS_SCHEMA, PURCHASE


def last_touch_attribution(
    clicks: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each purchase event that has an id to its user's latest campaign open within ``lookback``.

    Close events are ignored. Timestamp ties between opens are broken by the smallest ids. Purchases with no
    matching open, user or timestamp are retained with nulls in the four touch columns.
    """
    touch = struct(
        col("eventId").alias("sessionId"),
        "campaignId",
        "channelId",
        col("eventTime").alias("touchTime"),
    )
    is_touch = col("campaignId").isNotNull() & col("userId").isNotNull()
    # On equal timestamps, sort opens before purchases, with the preferred open last so LastNonNull selects it.
    sort_order = [
        "eventTime",
        is_event_type(PURCHASE),
        *(desc_nulls_first(name) for name in OPEN_TIEBREAKERS),
    ]

    def forward_fill_touch(events: DataFrame, scan: Scan) -> DataFrame:
        return scan(events, sort_order, touch=LastNonNull(when(is_touch, touch)))

    events = clicks.filter(is_event_type(APP_OPEN, PURCHASE)).select(
        *NARROW_CLICKS_SCHEMA.names
    )
    is_within_lookback = micros_between("touch.touchTime", "eventTime") <= to_micros(
        lookback
    )
    return (
        scan_by_key(events, "userId", forward_fill_touch, sized_by=clicks)
        .filter(col("purchaseId").isNotNull())
        .withColumn("touch", when(is_within_lookback, col("touch")))
        .select("userId", "eventTime", "purchaseId", "touch.*")
    )
