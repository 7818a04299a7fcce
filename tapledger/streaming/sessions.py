"""Streaming session frames and sequence attribution.

Both depend on the exact order of each user's events. Buffering events per user would skew a shared
account's traffic into one task, so the work is split into two steps:

1. Each batch advances a watermark. Events at or before it are *finalized* and processed immediately; only the
   rest are buffered, in a table partitioned by day. Each batch of finalized events is strictly later than the last.
   Spark's own watermark advances only after a batch, so a state store would have to ingest an entire backlog.
2. The batch operators run over the finalized events plus a small amount of per-user state from
   earlier batches, which is stored in a change log and committed together with the results.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tapledger.functions.attributes import is_event_type
from tapledger.functions.ordering import first_per_group
from tapledger.functions.times import to_micros
from tapledger.operators.attribution.sequence import (
    attribute_purchases_to_sessions,
    filter_relevant_levels,
    aggregate_stack_levels,
    get_pending_sessions,
)
from tapledger.operators.events.prepare import (
    collapse_simultaneous_events,
    prepare_clicks,
)
from tapledger.operators.sessions.frames import (
    BOUNDARY_COLUMNS,
    boundaries_to_frames,
    session_boundaries,
    is_frame_start,
)
from tapledger.plans.lineage import materialize
from tapledger.plans.scans import Scan, scan_by_key
from tapledger.schemas import (
    APP_CLOSE,
    APP_OPEN,
    NARROW_CLICKS_SCHEMA,
    SESSION_ATTRIBUTION_SCHEMA,
    PURCHASE,
    build_schema,
)
from tapledger.session import default_settings
from tapledger.sources.change_log import (
    WEIGHT_COLUMN,
    Batch,
    TableSpec,
    expand_by_weight,
    as_inserts,
)
from tapledger.streaming.feeds import (
    END_OF_FEED,
    WATERMARK_DELAY,
    is_end_marker,
    is_on_time,
)
from tapledger.streaming.job import ChangeLogJob, OnTimeEventsJob

FRAMES_SCHEMA = build_schema(
    build_schema(userId=StringType(), num=IntegerType()),
    SESSION_ATTRIBUTION_SCHEMA,
    startTime=TimestampType(),
    endTime=TimestampType(),
)
ATTRIBUTIONS_SCHEMA = build_schema(
    build_schema(
        userId=StringType(), eventTime=TimestampType(), purchaseId=StringType()
    ),
    SESSION_ATTRIBUTION_SCHEMA,
)
_NUMBERED_BOUNDARIES_SCHEMA = build_schema(
    StructType([NARROW_CLICKS_SCHEMA[name] for name in BOUNDARY_COLUMNS]),
    num=LongType(),
)
_PENDING_EVENTS_TABLE = TableSpec(NARROW_CLICKS_SCHEMA, "eventTime")

# Disable cache compression: building a dictionary is wasted work for IDs that rarely repeat.
_CACHE_CONFIG = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


class _FinalizedEventsJob(OnTimeEventsJob, ChangeLogJob):
    """Passes finalized events of ``event_types`` and their users' state from the ``carry`` table to ``_advance``."""

    event_types: ClassVar[tuple[str, ...]]

    @abstractmethod
    def _advance(
        self, batch: Batch, finalized: DataFrame, state: DataFrame
    ) -> DataFrame:
        """Write the results for the finalized events and return their users' updated state."""

    def writer(self, events: DataFrame) -> DataStreamWriter:
        is_relevant = (
            is_on_time("eventTime") & is_event_type(*self.event_types)
        ) | is_end_marker()
        # Each batch is read several times, so cache it with the IDs extracted and the raw attributes dropped.
        clicks = prepare_clicks(events.filter(is_relevant)).select(
            *NARROW_CLICKS_SCHEMA.names
        )
        return clicks.writeStream.foreachBatch(self._process)

    def _process(self, clicks: DataFrame, batch_id: int) -> None:
        if self._log.is_finished(batch_id):
            return
        try:
            with default_settings(clicks.sparkSession, _CACHE_CONFIG):
                self._settle(clicks.persist(), batch_id)
        finally:
            clicks.unpersist()

    def _settle(self, clicks: DataFrame, batch_id: int) -> None:
        event_time = col("eventTime")
        previous_watermark = self._log.mark("watermark")
        is_new = (
            lit(True)
            if previous_watermark is None
            else event_time > timestamp_micros(lit(previous_watermark))
        )
        max_event_time, late_count = clicks.agg(
            unix_micros(F.max(event_time)),
            count_if(~is_new & (event_time < END_OF_FEED)),
        ).first()
        if max_event_time is None:
            return
        batch_watermark = max_event_time - to_micros(WATERMARK_DELAY)
        watermark = (
            batch_watermark
            if previous_watermark is None
            else max(previous_watermark, batch_watermark)
        )
        is_finalized = event_time <= timestamp_micros(lit(watermark))
        new_events = clicks.filter(is_new & (event_time < END_OF_FEED)).select(
            *NARROW_CLICKS_SCHEMA.names
        )
        flushed_events = expand_by_weight(
            self._log.changes_until("waiting", watermark).filter(is_new)
        )
        finalized = new_events.filter(is_finalized).unionByName(flushed_events)
        with self._log.batch(batch_id) as batch:
            if not finalized.isEmpty():
                state = materialize(
                    self._log.rows("carry", keys=finalized.select("userId"))
                )
                batch.replace("carry", state, self._advance(batch, finalized, state))
            batch.write("waiting", as_inserts(new_events.filter(~is_finalized)))
            batch.forget_days_before("waiting", watermark)
            batch.set_mark("watermark", watermark)
        if late_count:
            self._late.append((batch_id, late_count))


class StreamingSessionFrames(_FinalizedEventsJob):
    """Computes ``session_frames`` over on-time events. The state is each user's last boundary and its number.

    A session appears with a null ``endTime`` as soon as its open event is finalized and stored in the state. When
    it ends, it is written to the append-only sessions table.
    """

    event_types = (APP_OPEN, APP_CLOSE)
    tables = {
        "sessions": TableSpec(FRAMES_SCHEMA),
        "carry": TableSpec(_NUMBERED_BOUNDARIES_SCHEMA, "userId"),
        "waiting": _PENDING_EVENTS_TABLE,
    }

    def _advance(
        self, batch: Batch, finalized: DataFrame, state: DataFrame
    ) -> DataFrame:
        events_with_state = finalized.unionByName(state, allowMissingColumns=True)
        is_last = col("nextType").isNull()
        boundaries = session_boundaries(
            events_with_state, counts_as=coalesce("num", lit(1))
        )
        numbered = materialize(boundaries.filter(is_frame_start() | is_last))
        batch.write(
            "sessions", as_inserts(boundaries_to_frames(numbered.filter(~is_last)))
        )
        return numbered.filter(is_last).select(*_NUMBERED_BOUNDARIES_SCHEMA.names)

    def result(self) -> DataFrame:
        open_sessions = boundaries_to_frames(
            self._log.rows("carry").withColumn("nextTime", lit(None).cast("timestamp"))
        )
        return (
            self._log.changes("sessions").drop(WEIGHT_COLUMN).unionByName(open_sessions)
        )


class StreamingSequenceAttribution(_FinalizedEventsJob):
    """Computes ``attribute_by_sequence`` over on-time events.

    The state never expires and holds each user's last attributed purchase and any later sessions that are
    still open. Each is a separate row, so even a very deep stack of unclosed sessions can be distributed.
    """

    event_types = (APP_OPEN, PURCHASE, APP_CLOSE)
    tables = {
        "attributions": TableSpec(ATTRIBUTIONS_SCHEMA),
        "carry": TableSpec(ATTRIBUTIONS_SCHEMA, "userId"),
        "waiting": _PENDING_EVENTS_TABLE,
    }

    def _advance(
        self, batch: Batch, finalized: DataFrame, state: DataFrame
    ) -> DataFrame:
        has_purchase = col("purchaseId").isNotNull()
        events = finalized.unionByName(_state_to_events(state))
        sessions = materialize(
            scan_by_key(events, "userId", _get_attributions_and_pending_sessions)
        )
        batch.replace(
            "attributions", state.filter(has_purchase), sessions.filter(has_purchase)
        )
        latest_attributions = first_per_group(
            sessions.filter(has_purchase), ["userId"], [desc("eventTime")]
        )
        return latest_attributions.unionByName(sessions.filter(~has_purchase))

    def result(self) -> DataFrame:
        return self._log.rows("attributions")


def _state_to_events(state: DataFrame) -> DataFrame:
    """Return the minimal events that reproduce the state: an open per session, directly before its purchase if any."""
    has_purchase = col("purchaseId").isNotNull()
    event_types = when(has_purchase, lit([APP_OPEN, PURCHASE])).otherwise(
        lit([APP_OPEN])
    )
    event_time = timestamp_micros(
        unix_micros("eventTime") - (has_purchase & is_event_type(APP_OPEN)).cast("int")
    )
    events = state.withColumnRenamed("sessionId", "eventId").withColumn(
        "eventType", explode(event_types)
    )
    return events.withColumn("eventTime", event_time)


def _get_attributions_and_pending_sessions(events: DataFrame, scan: Scan) -> DataFrame:
    levels = materialize(
        filter_relevant_levels(
            aggregate_stack_levels(collapse_simultaneous_events(events), scan)
        )
    )
    return attribute_purchases_to_sessions(levels, scan).unionByName(
        get_pending_sessions(levels), allowMissingColumns=True
    )
