"""Approximate distinct user counts using mergeable HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from tapledger.functions.attributes import is_event_type
from tapledger.functions.filters import not_null
from tapledger.functions.times import utc_date
from tapledger.schemas import APP_OPEN

# 2**14 registers: at most 16 KB per sketch, and a standard error of about 0.8%.
SKETCH_BITS = 14


def _user_sketch_agg() -> Column:
    # Hash first so that an empty id is counted; the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("userId"), SKETCH_BITS)


def approx_campaign_reach(clicks: DataFrame) -> DataFrame:
    """Compute exact open counts and approximate distinct users per campaign, per channel and in total.

    A single pass builds one sketch per campaign and channel; these are then merged for each of the three grains.
    """
    grains = {
        "campaign": col("campaignId"),
        "channel": col("channelId"),
        "total": lit(None),
    }
    group_id_by_grain = create_map(
        *(
            column
            for grain, group_id in grains.items()
            for column in (lit(grain), group_id)
        )
    )
    return (
        clicks.filter(is_event_type(APP_OPEN) & not_null("userId"))
        .groupBy("campaignId", "channelId")
        .agg(count("*").alias("opens"), _user_sketch_agg().alias("users"))
        .select(explode(group_id_by_grain).alias("grain", "groupId"), "opens", "users")
        .groupBy("grain", "groupId")
        .agg(
            F.sum("opens").alias("openCount"),
            hll_sketch_estimate(hll_union_agg("users")).alias("reach"),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one compact row per UTC day for storage, with the event count and a ``users`` sketch."""
    return (
        events.filter(not_null("userId", "eventTime"))
        .groupBy(utc_date("eventTime").alias("eventDate"))
        .agg(count("*").alias("eventCount"), _user_sketch_agg().alias("users"))
    )


def rolling_active_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users from daily sketches for each rolling window ending on a day with events.

    A day may have multiple sketches, one per ingested batch.
    """
    age_days = col("age")

    def estimate_active_users(days: int) -> Column:
        return hll_sketch_estimate(hll_union_agg(when(age_days < days, col("users"))))

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("eventDate", age_days).alias("eventDate"))
        .agg(
            F.sum(when(age_days == 0, col("eventCount"))).alias("eventCount"),
            *(
                estimate_active_users(days).alias(f"users{days}d")
                for days in window_days
            ),
        )
        .filter(not_null("eventCount"))
    )
