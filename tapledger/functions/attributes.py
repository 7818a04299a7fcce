"""Event type predicates and parsing of event attributes, which the app sends as JSON in double braces."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    isnull,
    json_object_keys,
    length,
    lit,
    ltrim,
    substring,
    trim,
    when,
)

from tapledger.schemas import APP_CLOSE, APP_OPEN, PURCHASE


class IdSource(NamedTuple):
    """The event type and attribute key that an id column is extracted from."""

    event_type: str
    key: str


# Attribute keys used for attribution.
ID_SOURCES = {
    "campaignId": IdSource(APP_OPEN, "campaign_id"),
    "channelId": IdSource(APP_OPEN, "channel_id"),
    "purchaseId": IdSource(PURCHASE, "purchase_id"),
}

_JSON_OPTIONS = {
    "allowUnquotedControlChars": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def is_event_type(*event_types: str) -> Column:
    """Check whether ``eventType`` exactly matches one of ``event_types``."""
    return col("eventType").isin(*event_types)


def is_session_boundary() -> Column:
    """Check whether the event is an app open or app close."""
    return is_event_type(APP_OPEN, APP_CLOSE)


def is_attribution_event() -> Column:
    """Check whether the event is a session boundary or a purchase, the only types used for attribution."""
    return is_event_type(APP_OPEN, PURCHASE, APP_CLOSE)


def repair_json(attributes: Column | str) -> Column:
    """Trim surrounding spaces, then strip the first and last characters (normally the extra braces)."""
    trimmed = trim(attributes)
    return substring(trimmed, lit(2), length(trimmed) - 2)


def is_json_object(text: Column | str) -> Column:
    """Check whether the text parses as a JSON object. Returns false for null."""
    # Double braces are never valid JSON. Checking for them first avoids a parser exception on nearly every row.
    return when(ltrim(text).startswith("{{"), False).otherwise(
        json_object_keys(text).isNotNull()
    )


def repair_json_if_needed(attributes: str) -> Column:
    """Apply ``repair_json`` unless the text is already a valid JSON object."""
    return when(is_json_object(attributes), col(attributes)).otherwise(
        repair_json(attributes)
    )


def with_id_columns(events: DataFrame, json_text: Column | str) -> DataFrame:
    """Add the three id columns. Each is null for other event types, a missing key, or malformed JSON.

    Strings are unescaped and other values are returned as compact JSON. The text is parsed once for all
    three ids, which is several times faster than a JSON path lookup for each.
    """
    fields = [source.key for source in ID_SOURCES.values()] + [
        _JSON_OPTIONS["columnNameOfCorruptRecord"]
    ]
    parsed = from_json(
        json_text, ", ".join(f"{name} string" for name in fields), _JSON_OPTIONS
    )
    is_well_formed = isnull("_parsed._broken")
    id_columns = {
        name: when(
            is_event_type(source.event_type) & is_well_formed,
            col(f"_parsed.{source.key}"),
        )
        for name, source in ID_SOURCES.items()
    }
    return events.withColumn("_parsed", parsed).withColumns(id_columns).drop("_parsed")


def filter_by_id_presence(clicks: DataFrame, *id_columns: str) -> DataFrame:
    """Return the clicks where at least one of ``id_columns`` is non-null.

    Spark would push a plain filter below the JSON parsing and parse each text again. Filtering with a
    generator that yields zero or one row prevents this predicate pushdown.
    """
    has_id = coalesce(*id_columns).isNotNull()
    candidates = clicks.filter(
        is_event_type(*(ID_SOURCES[name].event_type for name in id_columns))
    )
    return candidates.withColumn("_kept", explode(when(has_id, array(has_id)))).drop(
        "_kept"
    )
