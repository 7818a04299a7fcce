"""Deterministic ordering helpers that make results independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    isnull,
    sort_array,
    struct,
    when,
)

# Tiebreaker columns for events with the same user and timestamp.
EVENT_TIEBREAKERS = ("eventId", "eventType", "campaignId", "channelId", "purchaseId")
BOUNDARY_TIEBREAKERS = ("eventId", "eventType", "campaignId", "channelId")
OPEN_TIEBREAKERS = ("eventId", "campaignId", "channelId")


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last. Strings sort by code point."""
    return [asc_nulls_last(name) for name in columns]


def sort_key_struct(*columns: str) -> Column:
    """Build a struct of the given columns that ``min`` compares in ``nulls_last`` order."""
    return struct(
        *(
            field
            for name in columns
            for field in (isnull(name).alias(f"{name}IsNull"), name)
        )
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group.

    Spark applies the limit both before and after the shuffle, so even a skewed group shuffles one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def collect_ordered_list(item: Column, by: str) -> Column:
    """Collect a group's non-null items into an array ordered by the column ``by``."""
    return sort_array(
        collect_list(when(item.isNotNull(), struct(by, item.alias("item"))))
    )["item"]
