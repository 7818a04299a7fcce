"""Concurrent session counts for capacity planning."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, min_by, struct

from tapledger.functions.filters import not_null
from tapledger.functions.times import period_start
from tapledger.plans.running import RunningSum
from tapledger.plans.scans import scan_table


def concurrent_sessions(frames: DataFrame) -> DataFrame:
    """Return peak concurrency, measured at session starts, for each UTC hour in which a session starts.

    A session is active from start to end, inclusive. Starts and ends are counted per timestamp, and a
    single sweep-line pass gives the active count at each. ``peakTime`` is the earliest peak in the hour.
    """
    endpoints = array(
        struct(
            col("startTime").alias("instant"),
            lit(1).alias("started"),
            lit(0).alias("ended"),
        ),
        struct(
            col("endTime").alias("instant"),
            lit(0).alias("started"),
            lit(1).alias("ended"),
        ),
    )
    endpoint_counts = (
        frames.filter(not_null("userId", "startTime", "endTime"))
        .select(inline(endpoints))
        .groupBy("instant")
        .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    )
    running_counts = scan_table(
        endpoint_counts,
        ["instant"],
        remaining=RunningSum(col("started") - col("ended")),
    )
    active_count = col("remaining") + col("ended")
    return (
        running_counts.filter(col("started") > 0)
        .groupBy(period_start("instant", timedelta(hours=1)).alias("hourStart"))
        .agg(
            F.sum("started").alias("startedCount"),
            F.max(active_count).alias("peakActive"),
            min_by("instant", struct(-active_count, "instant")).alias("peakTime"),
        )
    )
