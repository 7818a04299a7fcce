"""Session frames: the intervals between a user's open and close events.

A user's opens and closes ("boundaries") are numbered together from 1. They are expected to alternate, so
an odd-numbered open starts a frame, and the next boundary of either type ends it. One missing or
duplicate boundary therefore hides the user's later sessions until another such error restores the parity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tapledger.functions.attributes import is_session_boundary, is_event_type
from tapledger.functions.ordering import BOUNDARY_TIEBREAKERS, nulls_last
from tapledger.plans.running import Lead, RunningSum
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.schemas import APP_OPEN

BOUNDARY_COLUMNS = (
    "userId",
    "eventId",
    "eventTime",
    "eventType",
    "campaignId",
    "channelId",
)


def boundary_order() -> list[Column | str]:
    """Return the sort keys for numbering a user's boundaries. Null timestamps sort first."""
    return ["eventTime", *nulls_last(*BOUNDARY_TIEBREAKERS)]


def interleaved_order() -> list[Column | str]:
    """Extend ``boundary_order`` so that other rows sort before boundaries with the same timestamp."""
    time_col, *tiebreakers = boundary_order()
    return [time_col, is_session_boundary().asc_nulls_first(), *tiebreakers]


def is_frame_start() -> Column:
    """Check whether a numbered boundary starts a frame."""
    return is_event_type(APP_OPEN) & (col("num") % 2 == 1)


def session_boundaries(clicks: DataFrame, counts_as: Column | None = None) -> DataFrame:
    """Return each open and close with its sequence number ``num`` and its successor's ``nextTime`` and ``nextType``.

    Duplicate rows are counted, and null user IDs form a single group. To resume an earlier sequence, include its
    last boundary and have ``counts_as`` evaluate to its sequence number for that row and to 1 for all others.
    """

    def number_boundaries(boundaries: DataFrame, scan: Scan) -> DataFrame:
        return scan(
            boundaries,
            boundary_order(),
            num=RunningSum(col("countsAs")),
            nextTime=Lead(col("eventTime")),
            nextType=Lead(col("eventType")),
        )

    increment = lit(1) if counts_as is None else counts_as
    boundaries = clicks.filter(is_session_boundary()).select(
        *BOUNDARY_COLUMNS, increment.alias("countsAs")
    )
    return scan_by_key(boundaries, "userId", number_boundaries, sized_by=clicks).drop(
        "countsAs"
    )


def boundaries_to_frames(boundaries: DataFrame) -> DataFrame:
    """Convert numbered boundaries to session frames. An unclosed frame has a null ``endTime``."""
    return boundaries.filter(is_frame_start()).select(
        "userId",
        col("num").cast("int"),
        col("eventId").alias("sessionId"),
        "campaignId",
        "channelId",
        col("eventTime").alias("startTime"),
        col("nextTime").alias("endTime"),
    )


def session_frames(clicks: DataFrame) -> DataFrame:
    """Return one row per session, keyed by ``userId`` and ``num``. ``sessionId`` is not necessarily unique."""
    return boundaries_to_frames(session_boundaries(clicks))
