"""Event types, table schemas, and helpers for conforming an input DataFrame to a schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The event types that the app sends, in the order of a typical session.
APP_OPEN = "app_open"
SEARCH_PRODUCT = "search_product"
VIEW_PRODUCT_DETAILS = "view_product_details"
PURCHASE = "purchase"
APP_CLOSE = "app_close"


class MissingColumnError(ValueError):
    """Raised when an input is missing a column that its schema requires."""


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema with the fields of ``base_schemas`` followed by ``columns``, all nullable."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


EVENTS_SCHEMA = build_schema(
    userId=StringType(),
    eventId=StringType(),
    eventTime=TimestampType(),
    eventType=StringType(),
    attributes=StringType(),
)
PURCHASES_SCHEMA = build_schema(
    purchaseId=StringType(),
    purchaseTime=TimestampType(),
    billingCost=DoubleType(),
    isConfirmed=BooleanType(),
)
DELIVERED_EVENTS_SCHEMA = build_schema(EVENTS_SCHEMA, receivedAt=TimestampType())
DELIVERED_PURCHASES_SCHEMA = build_schema(PURCHASES_SCHEMA, receivedAt=TimestampType())
PURCHASE_UPDATES_SCHEMA = build_schema(
    PURCHASES_SCHEMA,
    isDeleted=BooleanType(),
    updatedAt=TimestampType(),
    updateId=LongType(),
)
CAMPAIGN_SPEND_SCHEMA = build_schema(
    spendId=LongType(),
    campaignId=StringType(),
    channelId=StringType(),
    spendDate=DateType(),
    cost=DoubleType(),
)
CAMPAIGN_HOLDOUT_SCHEMA = build_schema(
    userId=StringType(),
    campaignId=StringType(),
    withheld=BooleanType(),
    assignedAt=TimestampType(),
)

# Events with the IDs extracted from their attributes, with and without the raw attributes column.
CLICKS_SCHEMA = build_schema(
    EVENTS_SCHEMA,
    campaignId=StringType(),
    channelId=StringType(),
    purchaseId=StringType(),
)
NARROW_CLICKS_SCHEMA = StructType(
    [field for field in CLICKS_SCHEMA if field.name != "attributes"]
)

# The attribution columns of a purchase, and a purchase record that includes them.
SESSION_ATTRIBUTION_SCHEMA = build_schema(
    sessionId=StringType(), campaignId=StringType(), channelId=StringType()
)
PROJECTION_SCHEMA = build_schema(PURCHASES_SCHEMA, SESSION_ATTRIBUTION_SCHEMA)


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnError`` if any required column is missing. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise MissingColumnError(f"{source} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, *, keep_extra: bool = False
) -> DataFrame:
    """Conform ``df`` to ``schema`` by column name, casting each column to its declared type.

    A missing column raises an error rather than being filled with nulls. Timestamps without a time zone are read as UTC.
    Extra columns are dropped, or placed after the declared ones if ``keep_extra`` is set.
    """
    require_columns(df.columns, schema.names, "the table")
    source_fields = {field.name.lower(): field for field in df.schema}
    declared_columns = [
        _cast_to_field(source_fields.pop(field.name.lower()), field) for field in schema
    ]
    extra_columns = (
        [quoted(field.name) for field in source_fields.values()] if keep_extra else []
    )
    return df.select(*declared_columns, *extra_columns)


def quoted(name: str) -> str:
    """Quote the column ``name`` with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def _cast_to_field(
    source_field: StructField, target_field: StructField
) -> Column | str:
    if (source_field.name, source_field.dataType) == (
        target_field.name,
        target_field.dataType,
    ):
        return source_field.name
    value = col(source_field.name)
    if isinstance(target_field.dataType, TimestampType) and isinstance(
        source_field.dataType, TimestampNTZType
    ):
        value = concat(value.cast("string"), lit("Z"))
    return value.cast(target_field.dataType).alias(target_field.name)
