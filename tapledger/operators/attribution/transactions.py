"""Collect each user's attributed purchases into nested arrays, and flatten them back to rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    flatten,
    floor,
    inline,
    isnotnull,
    struct,
    when,
)

from tapledger.functions.ordering import collect_ordered_list
from tapledger.operators.attribution.sequence import walk_sequence
from tapledger.operators.events.prepare import filter_timestamped_events
from tapledger.plans.running import RunningCount
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.schemas import SESSION_ATTRIBUTION_SCHEMA

PAGE_SIZE = 10_000


def build_transaction_pages(clicks: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each buyer's sequence-attributed purchases, newest first, into arrays of up to ``page_size``.

    Almost all buyers have only ``page`` 0. Prefer this format for storage: row size is bounded, so even a
    high-volume shared account cannot produce a row too large for a task.
    """
    return scan_by_key(
        filter_timestamped_events(clicks),
        "userId",
        partial(_paginate, page_size=page_size, every_user=False),
    )


def user_transactions(clicks: DataFrame) -> DataFrame:
    """Collect all purchases, newest first, into one row per user with a timestamped open, purchase or close.

    Pages are built and sorted in parallel and only concatenated here. Each user's array must still fit in
    a single row; use ``build_transaction_pages`` if it may be too large.
    """
    pages = scan_by_key(
        filter_timestamped_events(clicks),
        "userId",
        partial(_paginate, page_size=PAGE_SIZE, every_user=True),
    )
    return pages.groupBy("userId").agg(
        flatten(collect_ordered_list(col("transactions"), by="page")).alias(
            "transactions"
        )
    )


def _paginate(
    events: DataFrame, scan: Scan, page_size: int, every_user: bool
) -> DataFrame:
    numbered = scan(
        walk_sequence(events, scan, every_user=every_user),
        [desc("eventTime")],
        place=RunningCount(),
    )
    page = floor((col("place") - 1) / page_size).alias("page")
    transaction = when(
        isnotnull("purchaseId"), struct("purchaseId", *SESSION_ATTRIBUTION_SCHEMA.names)
    )
    return numbered.groupBy("userId", page).agg(
        collect_ordered_list(transaction, by="place").alias("transactions")
    )


def flatten_transactions(nested: DataFrame) -> DataFrame:
    """Explode full or paginated transaction arrays into one row per element; empty arrays produce no rows."""
    return nested.select("userId", inline("transactions"))
