"""Profile event attribute payloads and diagnose missing ids."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    from_json,
    isnull,
    trim,
    when,
)

from tapledger.functions.attributes import (
    ID_SOURCES,
    is_json_object,
    is_event_type,
    repair_json,
    with_id_columns,
)
from tapledger.functions.times import utc_date
from tapledger.schemas import APP_OPEN, PURCHASE


def attribute_quality(events: DataFrame) -> DataFrame:
    """Count opens and purchases per UTC received date by the first id extraction check that they fail.

    ``verdict`` is one of ``absent``, ``single_braces`` (valid JSON, which the repair corrupts), ``malformed``,
    ``missing_id`` or ``ok``.
    """
    repaired_json = repair_json("attributes")
    is_missing_id = reduce(
        or_,
        (
            is_event_type(source.event_type) & isnull(name)
            for name, source in ID_SOURCES.items()
        ),
    )
    quality_status = (
        when(col("attributes").isNull() | (trim("attributes") == ""), "absent")
        .when(is_json_object("attributes"), "single_braces")
        .when(~is_json_object(repaired_json), "malformed")
        .when(is_missing_id, "missing_id")
        .otherwise("ok")
    )
    daily_type_total = F.sum("eventCount").over(
        Window.partitionBy("receivedDate", "eventType")
    )
    return (
        with_id_columns(events.filter(is_event_type(APP_OPEN, PURCHASE)), repaired_json)
        .groupBy(
            utc_date("receivedAt").alias("receivedDate"),
            "eventType",
            quality_status.alias("verdict"),
        )
        .agg(count("*").alias("eventCount"))
        .withColumn("eventShare", col("eventCount") / daily_type_total)
    )


def attribute_key_profile(events: DataFrame) -> DataFrame:
    """Profile top-level keys per event type: counts, first and last received times, and whether each is used."""
    is_used = reduce(
        or_,
        (
            col("eventType").eqNullSafe(source.event_type)
            & (col("attributeKey") == source.key)
            for source in ID_SOURCES.values()
        ),
    )
    # Use explode_outer so that Spark does not parse the JSON a second time to filter out empty maps.
    entries = explode_outer(from_json(repair_json("attributes"), "map<string, string>"))
    return (
        events.filter(col("attributes").isNotNull())
        .select("eventType", "receivedAt", entries.alias("attributeKey", "value"))
        .filter(col("attributeKey").isNotNull())
        .groupBy("eventType", "attributeKey")
        .agg(
            count("*").alias("eventCount"),
            count_if(col("value").isNull()).alias("nullCount"),
            F.min("receivedAt").alias("firstReceived"),
            F.max("receivedAt").alias("lastReceived"),
        )
        .withColumn("isUsed", is_used)
    )
