"""Helpers for building synthetic event histories from a compact notation."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapledger.schemas import DELIVERED_EVENTS_SCHEMA, DELIVERED_PURCHASES_SCHEMA

START = datetime(2025, 3, 3, tzinfo=UTC)

EVENT_TYPES_BY_CODE = {
    "O": "app_open",
    "S": "search_product",
    "V": "view_product_details",
    "P": "purchase",
    "C": "app_close",
}


def table(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so that reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def encode_attributes(**attributes: object) -> str:
    """Serialize attributes in the app's format: JSON wrapped in an extra pair of braces."""
    return "{" + json.dumps(attributes) + "}"


def make_event(
    user: str | None,
    label: str,
    time: datetime | None,
    received: datetime | None = None,
    **ids: object,
) -> tuple:
    """Build a delivered event row from a ``label`` such as ``O1``: an event type code followed by the event ID.

    An open's campaign and channel IDs and a purchase's ID are derived from the label unless overridden in ``ids``.
    """
    default_ids = {
        "O": {"campaign_id": f"campaign {label}", "channel_id": f"channel {label}"},
        "P": {"purchase_id": label},
    }
    attributes = (
        encode_attributes(**{**default_ids[label[0]], **ids})
        if label[0] in default_ids
        else None
    )
    return (
        user,
        label[1:],
        time,
        EVENT_TYPES_BY_CODE[label[0]],
        attributes,
        received or time or START,
    )


def parse_events(
    history: str, user: str | None = "ann", pace: timedelta = timedelta(seconds=20)
) -> list[tuple]:
    """Parse a history like ``O1 P2=C3`` into event rows: tokens are ``pace`` apart and ``=`` joins simultaneous events."""
    time_steps = enumerate(history.split())
    return [
        make_event(user, label, START + step * pace)
        for step, token in time_steps
        for label in token.split("=")
    ]


def create_events_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, DELIVERED_EVENTS_SCHEMA, rows)


def create_ledger_df(spark: SparkSession, **costs: float | None) -> DataFrame:
    """Create a ledger DataFrame with one confirmed row per purchase ID in ``costs``."""
    return table(
        spark,
        DELIVERED_PURCHASES_SCHEMA,
        [
            (purchase_id, START, cost, True, START)
            for purchase_id, cost in costs.items()
        ],
    )
