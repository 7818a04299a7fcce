"""Replay a data directory's tables through the streaming jobs, using new scratch directories on shared storage.

Rows are published to a landing folder as a series of deliveries. After each delivery, the job resumes from its
checkpoint, processes all available data and stops. Its final output table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapledger.plans.lineage import new_scratch_dir
from tapledger.sources.csv_feeds import CLICKSTREAM_FEED, stream_records
from tapledger.sources.replay import (
    build_range_filters,
    build_delivery_filters,
    restore_csv_files,
)
from tapledger.sources.tables import (
    read_archived_lines,
    read_clickstream,
    read_purchase_updates,
    read_purchases,
)
from tapledger.streaming.feeds import (
    FILES_PER_BATCH,
    LandingFolder,
    BatchAlignedLandingFolder,
)
from tapledger.streaming.ingest import CsvIngest, EventDeduplication
from tapledger.streaming.job import StreamJob
from tapledger.streaming.matching import PurchaseMatching
from tapledger.streaming.reports import StreamingLedgerTotals, StreamingMarketingReports
from tapledger.streaming.sessions import (
    StreamingSequenceAttribution,
    StreamingSessionFrames,
)
from tapledger.streaming.windows import AbandonedVisits, CampaignTraffic

DELIVERY_COUNT = 2


def replay(
    job: StreamJob,
    *tables: DataFrame,
    waves: int = DELIVERY_COUNT,
    time: str = "receivedAt",
    files_per_wave: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``tables`` through ``job`` ordered by the ``time`` column, close the feeds, and return the job's result.

    The input is split into ``waves`` deliveries, each processed as one micro-batch by default. If ``files_per_wave``
    or ``files_per_batch`` is set, deliveries are range-partitioned into files and a micro-batch may end after any file.
    """
    if files_per_wave and not files_per_batch:
        files_per_batch = FILES_PER_BATCH
    folder_cls = LandingFolder if files_per_batch else BatchAlignedLandingFolder
    landing_folders = [
        folder_cls(job.spark, new_scratch_dir(job.spark, "deliveries"), df.schema, time)
        for df in tables
    ]
    delivery_filters = build_delivery_filters(waves, *tables, time=time)
    staging_dirs = [
        folder.draft(df, delivery_filters, files_per_wave)
        for folder, df in zip(landing_folders, tables)
    ]
    for delivery_number, delivery_dirs in enumerate(zip(*staging_dirs), start=1):
        for folder, staging_dir in zip(landing_folders, delivery_dirs):
            folder.publish(staging_dir)
            if delivery_number == waves:
                folder.close()
        job.catch_up(*(folder.stream(files_per_batch) for folder in landing_folders))
    return job.result()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file in a landing folder exactly once and return the prepared events."""
    lines_df = read_archived_lines(spark, data_dir, CLICKSTREAM_FEED.name)
    landing_dir = new_scratch_dir(spark, "inbox")
    job = CsvIngest(spark, new_scratch_dir(spark, "ingest"))
    for delivery_filter in build_range_filters(DELIVERY_COUNT, col("lineNo"), lines_df):
        restore_csv_files(
            lines_df.filter(delivery_filter), CLICKSTREAM_FEED.header, landing_dir
        )
        job.catch_up(stream_records(spark, landing_dir, CLICKSTREAM_FEED))
    return job.result()


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time events using watermark-bounded state."""
    return replay(
        EventDeduplication(spark, new_scratch_dir(spark, "dedupe")),
        read_clickstream(spark, data_dir),
    )


def stream_campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app opens per campaign over sliding one-hour windows."""
    return replay(
        CampaignTraffic(spark, new_scratch_dir(spark, "traffic")),
        read_clickstream(spark, data_dir),
    )


def stream_abandoned_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits with product views but no purchase, for retargeting."""
    return replay(
        AbandonedVisits(spark, new_scratch_dir(spark, "visits")),
        read_clickstream(spark, data_dir),
    )


def stream_session_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct open-to-close sessions from out-of-order events across micro-batches."""
    return replay(
        StreamingSessionFrames(spark, new_scratch_dir(spark, "frames")),
        read_clickstream(spark, data_dir),
    )


def stream_sequence_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases as events arrive, keeping per-user session state across micro-batches."""
    job = StreamingSequenceAttribution(spark, new_scratch_dir(spark, "attribution"))
    return replay(job, read_clickstream(spark, data_dir))


def stream_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchase events to ledger rows, flagging events with no billing record within an hour."""
    job = PurchaseMatching(spark, new_scratch_dir(spark, "matching"))
    return replay(
        job, read_clickstream(spark, data_dir), read_purchases(spark, data_dir)
    )


def stream_marketing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top campaigns and top channels reports as events and ledger rows arrive."""
    job = StreamingMarketingReports(spark, new_scratch_dir(spark, "reports"))
    return replay(
        job, read_clickstream(spark, data_dir), read_purchases(spark, data_dir)
    )


def stream_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily confirmed revenue as corrections confirm, reprice and delete purchases."""
    job = StreamingLedgerTotals(spark, new_scratch_dir(spark, "ledger-totals"))
    job.load(read_purchases(spark, data_dir))
    return replay(job, read_purchase_updates(spark, data_dir), time="updatedAt")
