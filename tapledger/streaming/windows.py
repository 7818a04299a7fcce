"""Streaming window aggregations: campaign traffic and abandoned visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, TimestampType

from tapledger.functions.attributes import is_event_type
from tapledger.operators.events.prepare import prepare_clicks
from tapledger.operators.sessions.visits import VISIT_GAP
from tapledger.plans.lineage import materialize
from tapledger.schemas import APP_OPEN, PURCHASE, VIEW_PRODUCT_DETAILS, build_schema
from tapledger.sources.change_log import TableSpec
from tapledger.streaming.feeds import filter_on_time_rows
from tapledger.streaming.job import ChangeLogJob, StreamJob

WINDOW_COUNTS_SCHEMA = build_schema(
    windowStart=TimestampType(),
    windowEnd=TimestampType(),
    campaignId=StringType(),
    openCount=LongType(),
)
VISITS_SCHEMA = build_schema(
    userId=StringType(),
    startTime=TimestampType(),
    endTime=TimestampType(),
    eventCount=LongType(),
    viewCount=LongType(),
)


class CampaignTraffic(ChangeLogJob):
    """Counts on-time app opens per campaign in one-hour windows sliding every 30 minutes, including open windows."""

    tables = {"windows": TableSpec(WINDOW_COUNTS_SCHEMA, "windowStart")}

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        counts = (
            prepare_clicks(
                filter_on_time_rows(events, "eventTime", is_event_type(APP_OPEN))
            )
            .groupBy(window("eventTime", "1 hour", "30 minutes"), "campaignId")
            .count()
            .select("window.start", "window.end", "campaignId", "count")
            .toDF(*WINDOW_COUNTS_SCHEMA.names)
        )
        return {
            "main": counts.writeStream.outputMode("update").foreachBatch(self._upsert)
        }

    def result(self) -> DataFrame:
        return self._log.rows("windows")

    def _upsert(self, counts: DataFrame, _batch_id: int) -> None:
        """Upsert window counts. Stored counts are replaced, not incremented, so replaying a batch is idempotent."""
        updates = materialize(counts)
        if not updates.isEmpty():
            existing = self._log.rows(
                "windows", keys=updates.select("windowStart", "campaignId")
            )
            with self._log.batch() as batch:
                batch.replace("windows", existing, updates)


class AbandonedVisits(StreamJob):
    """Emits each visit with a product view and no purchase once, when on-time rows can no longer change it."""

    def writers(self, events: DataFrame) -> dict[str, DataStreamWriter]:
        abandoned = (
            filter_on_time_rows(events, "eventTime", col("userId").isNotNull())
            .groupBy(
                "userId",
                session_window("eventTime", f"{VISIT_GAP.total_seconds():.0f} seconds"),
            )
            .agg(
                F.min("eventTime").alias("startTime"),
                F.max("eventTime").alias("endTime"),
                count("*").alias("eventCount"),
                count_if(is_event_type(VIEW_PRODUCT_DETAILS)).alias("viewCount"),
                count_if(is_event_type(PURCHASE)).alias("purchaseCount"),
            )
            .filter((col("viewCount") > 0) & (col("purchaseCount") == 0))
            .select(*VISITS_SCHEMA.names)
        )
        return {"main": self._append_to("visits", abandoned)}

    def result(self) -> DataFrame:
        return self._read("visits", VISITS_SCHEMA)
