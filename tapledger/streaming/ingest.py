"""Streaming jobs for CSV ingestion and event deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType

from tapledger.operators.events.prepare import prepare_clicks
from tapledger.schemas import CLICKS_SCHEMA, EVENTS_SCHEMA, build_schema
from tapledger.sources.csv_feeds import (
    CLICKSTREAM_FEED,
    get_accepted_records,
    get_rejected_records,
    validate_records,
)
from tapledger.streaming.feeds import filter_on_time_rows
from tapledger.streaming.job import StreamJob, OnTimeEventsJob

_REJECTION_SCHEMA = build_schema(
    **dict.fromkeys(
        ("fileName", *EVENTS_SCHEMA.names, "badColumn", "badValue"), StringType()
    )
)
_INGESTED_SCHEMA = build_schema(
    CLICKS_SCHEMA, rejection=_REJECTION_SCHEMA, outcome=StringType()
)


class CsvIngest(StreamJob):
    """Appends prepared events from a ``stream_records`` stream to a table, processing each file exactly once.

    Accepted and rejected records are two partitions of one sink, so each file is parsed once and both outputs
    are committed atomically.
    """

    def writers(self, records_df: DataFrame) -> dict[str, DataStreamWriter]:
        clicks_df = prepare_clicks(
            validate_records(records_df, CLICKSTREAM_FEED), keep_extra=True
        )
        return {"main": self._append_to("clicks", clicks_df).partitionBy("outcome")}

    def result(self) -> DataFrame:
        return get_accepted_records(self._read("clicks", _INGESTED_SCHEMA))

    def rejected(self) -> DataFrame:
        """Return the records that failed validation as strings, with the source file and invalid column and value."""
        return get_rejected_records(self._read("clicks", _INGESTED_SCHEMA))


class EventDeduplication(OnTimeEventsJob):
    """Appends deduplicated on-time events as they arrive, evicting state once no on-time duplicate can follow."""

    def writer(self, events_df: DataFrame) -> DataStreamWriter:
        return self._append_to(
            "events",
            filter_on_time_rows(events_df, "eventTime")
            .select(*EVENTS_SCHEMA.names)
            .dropDuplicates(),
        )

    def result(self) -> DataFrame:
        return self._read("events", EVENTS_SCHEMA)
