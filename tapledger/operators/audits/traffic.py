"""Traffic profiling and detection of bots, heavy hitters and daily anomalies."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    spark_partition_id,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    zeroifnull,
)

from tapledger.functions.attributes import filter_by_id_presence, is_event_type
from tapledger.functions.filters import not_null
from tapledger.functions.times import to_micros, period_number, utc_date
from tapledger.plans.joins import LookupTable
from tapledger.plans.running import RunningSum
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.plans.stacking import union_with_source
from tapledger.schemas import (
    APP_OPEN,
    EVENTS_SCHEMA,
    PURCHASE,
    SEARCH_PRODUCT,
    VIEW_PRODUCT_DETAILS,
)

BASELINE_DAYS = 14
MIN_ACTIVE_BASELINE_DAYS = 7
ANOMALY_STDDEV_THRESHOLD = 3

# Maximum number of sketches remaining after each merge level.
_SKETCH_GROUPS = (2**15, 2**10, 2**5, 1)


def workload_profile(clicks: DataFrame) -> DataFrame:
    """Return one row of cluster sizing metrics, computed over events with a non-null user id."""
    user_events = clicks.filter(not_null("userId"))
    user_stats = user_events.groupBy("userId").agg(
        count("*").alias("events"),
        count_if(is_event_type(APP_OPEN)).alias("opens"),
        count_if(is_event_type(SEARCH_PRODUCT, VIEW_PRODUCT_DETAILS, PURCHASE)).alias(
            "actions"
        ),
        bool_or(is_event_type(PURCHASE)).alias("buys"),
    )
    orders = user_events.filter(is_event_type(PURCHASE)).select("purchaseId").distinct()
    event_count = zeroifnull(F.sum("events"))
    open_count = zeroifnull(F.sum("opens"))
    return union_with_source(users=user_stats, orders=orders).agg(
        event_count.alias("eventCount"),
        count("userId").alias("userCount"),
        open_count.alias("openCount"),
        count_if("buys").alias("buyerCount"),
        count("purchaseId").alias("orderCount"),
        try_divide(open_count, count("userId")).alias("opensPerUser"),
        try_divide(F.sum("actions"), open_count).alias("actionsPerOpen"),
        try_divide(count_if("buys"), count("userId")).alias("buyerShare"),
        try_divide(F.max("events"), event_count).alias("heaviestUserShare"),
    )


def automated_users(
    events: DataFrame,
    min_burst: int = 30,
    window_duration: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Return users with at least ``min_burst`` distinct events within ``window_duration``, and their first peak.

    Each event emits a +1 delta at its timestamp and a -1 delta when it leaves the window. A running sum over
    the deltas is linear in the number of events, whereas a sliding frame would recount a bot's whole burst at
    every row. A burst overlaps at most two tumbling windows of the same duration, so only users with at least
    half of ``min_burst`` in one such window need to be scanned.
    """
    expiry = timestamp_micros(unix_micros("eventTime") + to_micros(window_duration))
    deltas = array(
        struct("eventTime", lit(1).alias("change")),
        struct(expiry.alias("eventTime"), lit(-1).alias("change")),
    )

    def compute_burst_stats(df: DataFrame, scan: Scan) -> DataFrame:
        event_deltas = df.distinct().select(
            "userId", is_event_type(PURCHASE).alias("isPurchase"), inline(deltas)
        )
        return (
            scan(event_deltas, ["eventTime", "change"], burst=RunningSum(col("change")))
            .filter(col("change") > 0)
            .groupBy("userId")
            .agg(
                F.max("burst").alias("peakBurst"),
                min_by("eventTime", struct(-col("burst"), "eventTime")).alias(
                    "peakTime"
                ),
                count("*").alias("eventCount"),
                count_if("isPurchase").alias("purchaseEvents"),
            )
        )

    valid_events = events.select(*EVENTS_SCHEMA.names).filter(
        not_null("userId", "eventTime")
    )
    window_counts = valid_events.groupBy(
        "userId", period_number("eventTime", window_duration)
    ).count()
    candidate_users = (
        window_counts.filter(col("count") * 2 >= min_burst).select("userId").distinct()
    )
    candidate_events = LookupTable(candidate_users, "userId").join(
        valid_events, "left_semi"
    )
    return scan_by_key(
        candidate_events, "userId", compute_burst_stats, sized_by=valid_events
    ).filter(col("peakBurst") >= min_burst)


def approx_heavy_users(events: DataFrame, min_share: float = 1 / 500) -> DataFrame:
    """Return every user with at least ``min_share`` of all events, and none with less than half of that.

    Uses a single pass with a frequent-items sketch, whose count error is at most 3.5 / capacity of all events.
    The capacity bounds that error to an eighth of ``min_share``, and the threshold lies midway between the two
    limits. Per-partition sketches are merged by tree aggregation, so no task receives more than a few dozen.
    """
    max_candidates = math.ceil(2 / min_share)
    capacity = math.ceil(28 / min_share)
    sketches = (
        events.filter(not_null("userId"))
        .withColumn("group", spark_partition_id())
        .groupBy(col("group") % _SKETCH_GROUPS[0])
        .agg(
            call_function("approx_top_k_accumulate", col("userId"), lit(capacity)),
            count("*"),
        )
        .toDF("group", "sketch", "totalEvents")
    )
    for num_groups in _SKETCH_GROUPS[1:]:
        merge_exprs = call_function(
            "approx_top_k_combine", col("sketch"), lit(capacity)
        ), F.sum("totalEvents")
        sketches = (
            sketches.groupBy(col("group") % num_groups)
            .agg(*merge_exprs)
            .toDF(*sketches.columns)
        )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(max_candidates))
    top_users = sketches.select(
        inline(top_k).alias("userId", "estimatedEvents"), "totalEvents"
    )
    return top_users.filter(
        col("estimatedEvents") >= col("totalEvents") * (0.75 * min_share)
    )


def campaign_traffic_anomalies(clicks: DataFrame) -> DataFrame:
    """Return days when a campaign's opens are more than three standard deviations above the prior 14-day mean.

    Days without opens count as 0, and at least seven of the fourteen must have opens. The comparison uses
    squared integers, so rounding errors cannot flag a count that is exactly on the threshold.
    """
    campaign_window = Window.partitionBy("campaignId").orderBy(unix_date("eventDate"))

    def apply_baseline_window(aggregate: Column) -> Column:
        return aggregate.over(campaign_window.rangeBetween(-BASELINE_DAYS, -1))

    open_count = col("openCount").cast("decimal(15, 0)")
    baseline_sum = col("total")
    sum_of_squares = col("squares")
    scaled_deviation = open_count * BASELINE_DAYS - baseline_sum
    scaled_variance = sum_of_squares * BASELINE_DAYS - baseline_sum * baseline_sum
    return (
        filter_by_id_presence(clicks, "campaignId")
        .filter(not_null("eventTime"))
        .groupBy("campaignId", utc_date("eventTime").alias("eventDate"))
        .agg(count("*").alias("openCount"))
        .withColumns(
            {
                "activeDays": apply_baseline_window(count("*")),
                "total": apply_baseline_window(F.sum(open_count)),
                "squares": apply_baseline_window(F.sum(open_count * open_count)),
            }
        )
        .filter(col("activeDays") >= MIN_ACTIVE_BASELINE_DAYS)
        .filter(
            (scaled_deviation > 0)
            & (
                scaled_deviation * scaled_deviation
                > scaled_variance * ANOMALY_STDDEV_THRESHOLD**2
            )
        )
        .select(
            "campaignId",
            "eventDate",
            "openCount",
            (baseline_sum.cast("double") / BASELINE_DAYS).alias("baselineMean"),
            (sqrt(scaled_variance) / BASELINE_DAYS).alias("baselineDeviation"),
        )
    )
