"""Attribute repair, id extraction and deduplication of simultaneous events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapledger.functions.attributes import (
    is_attribution_event,
    repair_json,
    with_id_columns,
)
from tapledger.functions.ordering import EVENT_TIEBREAKERS, first_per_group, nulls_last
from tapledger.schemas import NARROW_CLICKS_SCHEMA, EVENTS_SCHEMA, conform_to_schema


def repair_attributes(events: DataFrame) -> DataFrame:
    """Convert ``{{...}}`` to JSON by stripping the first and last characters. This corrupts already valid JSON."""
    return events.withColumn("attributes", repair_json("attributes"))


def extract_attributes(events: DataFrame) -> DataFrame:
    """Add ``campaignId`` and ``channelId`` from the JSON of opens, and ``purchaseId`` from purchases."""
    return with_id_columns(events, "attributes")


def prepare_clicks(
    events: DataFrame, *, repair: bool = True, keep_extra: bool = False
) -> DataFrame:
    """Conform a table to the event schema by column name, repair its attributes and extract their ids.

    Pass ``repair=False`` for a source that sends plain JSON, and ``keep_extra=True`` to keep columns
    beyond the five in the event schema. Also supports streaming DataFrames.
    """
    conformed = conform_to_schema(events, EVENTS_SCHEMA, keep_extra=keep_extra)
    return extract_attributes(repair_attributes(conformed) if repair else conformed)


def attribution_events(clicks: DataFrame) -> DataFrame:
    """Return open, purchase and close events without the raw ``attributes`` column."""
    return clicks.filter(is_attribution_event()).select(*NARROW_CLICKS_SCHEMA.names)


def filter_timestamped_events(clicks: DataFrame) -> DataFrame:
    """Return the ``attribution_events`` with a non-null ``eventTime``."""
    return attribution_events(clicks).filter(col("eventTime").isNotNull())


def collapse_simultaneous_events(clicks: DataFrame) -> DataFrame:
    """Deduplicate timestamped attribution events by user and time, keeping the first by id, type and contents."""
    return first_per_group(
        filter_timestamped_events(clicks),
        ["userId", "eventTime"],
        nulls_last(*EVENT_TIEBREAKERS),
    )
