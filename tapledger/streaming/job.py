"""Base classes that manage state storage and the query lifecycle for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import ExitStack
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tapledger.schemas import DELIVERED_EVENTS_SCHEMA
from tapledger.session import default_settings
from tapledger.sources.change_log import ChangeLog, TableSpec
from tapledger.sources.parquet import read_table
from tapledger.streaming.feeds import is_on_time

# Defaults for streaming queries. Values already set on the session take precedence.
STREAMING_CONFIG = {
    # Use RocksDB because two days of event state do not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows map-side to avoid skew from shuffling all of a shared account's events to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_POLL_INTERVAL_SECONDS = 1


class LateRowsError(RuntimeError):
    """Raised when a source violates arrival order, causing on-time rows to arrive behind the watermark."""


class StreamJob(ABC):
    """Base class for jobs that run one or more streaming queries, with tables and checkpoints under ``path``.

    Restarting a job on the same path resumes from its checkpoints without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        # (batch ID, late row count) pairs for the current run, recorded by jobs that manage their own watermark.
        self._late: list[tuple[int, int]] = []

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's stream writers from its input streams, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def _start(
        self, *streams: DataFrame, **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start all queries. If one fails to start, stop those already running."""
        queries = []
        with default_settings(
            self.spark, STREAMING_CONFIG
        ), ExitStack() as cleanup_stack:
            for name, writer in self.writers(*streams).items():
                configured_writer = writer.trigger(**trigger) if trigger else writer
                queries.append(
                    configured_writer.start(
                        checkpointLocation=f"{self.path}/checkpoints/{name}"
                    )
                )
                cleanup_stack.callback(queries[-1].stop)
            cleanup_stack.pop_all()
        return queries

    def run(self, *streams: DataFrame, **trigger: str | bool) -> None:
        """Run until all queries terminate or one fails. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        Raises ``LateRowsError`` if a watermark drops a row, which only happens when a source violates arrival order.
        """
        self._late.clear()
        queries = self._start(*streams, **trigger)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
                _check_no_dropped_rows(queries, self._late)
        finally:
            for query in queries:
                query.stop()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.run(*streams, availableNow=True)

    def _append_to(self, table_name: str, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option(
            "path", f"{self.path}/{table_name}"
        )

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, f"{self.path}/{table_name}", schema)


def _check_no_dropped_rows(
    queries: list[StreamingQuery], job_late_counts: list[tuple[int, int]]
) -> None:
    spark_late_counts = (
        (
            progress.batchId,
            sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ),
        )
        for query in queries
        for progress in query.recentProgress
    )
    for batch_id, num_dropped in (*job_late_counts, *spark_late_counts):
        if num_dropped:
            raise LateRowsError(
                f"batch {batch_id} got {num_dropped} row(s) too late to count them"
            )


class ChangeLogJob(StreamJob):
    """A streaming job that stores its ``tables`` in a change log."""

    tables: ClassVar[Mapping[str, TableSpec]]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._log = ChangeLog(spark, path, self.tables)

    def compact(self) -> None:
        """Compact the small files written by micro-batches. Run this periodically while the job is stopped."""
        self._log.snapshot()


class OnTimeEventsJob(StreamJob):
    """A streaming job that processes on-time clickstream events and routes all other rows to a quarantine table."""

    @abstractmethod
    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the job's main query."""

    def writers(self, events_df: DataFrame) -> dict[str, DataStreamWriter]:
        quarantined_df = events_df.filter(~is_on_time("eventTime")).select(
            *DELIVERED_EVENTS_SCHEMA.names
        )
        return {
            "main": self.writer(events_df),
            "untimely": self._append_to("untimely", quarantined_df),
        }

    def untimely(self) -> DataFrame:
        """Return the quarantined rows, whose event time is null or outside the arrival tolerance."""
        return self._read("untimely", DELIVERED_EVENTS_SCHEMA)
