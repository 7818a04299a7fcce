"""Compact many small event deliveries into one deduplicated, date-partitioned table."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    pmod,
    unix_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, TimestampType

from tapledger.functions.times import utc_date
from tapledger.plans.hot_keys import find_hot_keys, compute_task_count
from tapledger.schemas import (
    DELIVERED_EVENTS_SCHEMA,
    EVENTS_SCHEMA,
    conform_to_schema,
    build_schema,
)
from tapledger.sources.daily_table import DailyTable

STORED_EVENTS_SCHEMA = build_schema(
    EVENTS_SCHEMA,
    firstReceived=TimestampType(),
    lastReceived=TimestampType(),
    eventDate=DateType(),
)

ROWS_PER_FILE = 1_000_000


class EventTable:
    """A Parquet table of deduplicated events, partitioned by ``eventDate``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DailyTable(spark, path, STORED_EVENTS_SCHEMA, "eventDate")

    def merge(self, delivered_events: DataFrame) -> None:
        """Idempotently merge delivered events into their date partitions.

        Only affected partitions are read and rewritten, each as a few well-sized files, so small files never
        accumulate. A single shuffle both co-locates duplicates and assigns rows to output files. An interrupted
        merge leaves the table unchanged.
        """
        new_events = conform_to_schema(
            delivered_events, DELIVERED_EVENTS_SCHEMA
        ).select(
            *EVENTS_SCHEMA.names,
            col("receivedAt").alias("firstReceived"),
            col("receivedAt").alias("lastReceived"),
            utc_date("eventTime").alias("eventDate"),
        )
        stored_events = self.table.rows(self.table.days_of(new_events))
        repartitioned = _repartition_by_file(
            stored_events.unionByName(_preaggregate_skewed_events(new_events))
        )
        self.table.replace(_deduplicate_events(repartitioned, "file"), rebalance=False)

    def events(self) -> DataFrame:
        """Return the stored events with their first and last received timestamps."""
        return self.table.rows()


def _preaggregate_skewed_events(events: DataFrame) -> DataFrame:
    """Pre-aggregate heavily duplicated events map-side so they do not overload a single write task."""
    hashed = events.withColumn("event", xxhash64(*EVENTS_SCHEMA.names))
    hot_keys = find_hot_keys(hashed, "event")
    if hot_keys is None:
        return events
    return (
        hashed.filter(~hot_keys.matches)
        .drop("event")
        .unionByName(_deduplicate_events(hashed.filter(hot_keys.matches)))
    )


def _repartition_by_file(events: DataFrame) -> DataFrame:
    """Assign an output ``file`` id and repartition by it. Days above ``ROWS_PER_FILE`` span several files."""
    epoch_day = zeroifnull(unix_date("eventDate"))
    row_counts = dict(events.groupBy(epoch_day).count().collect())
    file_counts = {
        day: math.ceil(count / ROWS_PER_FILE)
        for day, count in row_counts.items()
        if count > ROWS_PER_FILE
    }

    def lookup_by_day(values: dict[int, int]) -> Column:
        return create_map(
            *(lit(item) for entry in values.items() for item in entry)
        ).cast("map<int, int>")[epoch_day]

    first_file_id = lookup_by_day(
        dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    )
    file_id = coalesce(
        first_file_id + pmod(F.hash(*EVENTS_SCHEMA.names), lookup_by_day(file_counts)),
        epoch_day,
    )
    return events.withColumn("file", file_id).repartitionById(
        compute_task_count(events.sparkSession, sum(row_counts.values())), "file"
    )


def _deduplicate_events(events: DataFrame, *partition_columns: str) -> DataFrame:
    return events.groupBy(*EVENTS_SCHEMA.names, "eventDate", *partition_columns).agg(
        F.min("firstReceived").alias("firstReceived"),
        F.max("lastReceived").alias("lastReceived"),
    )
