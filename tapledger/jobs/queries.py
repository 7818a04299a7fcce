"""Batch job entry points that replay the tables in a data directory into new scratch directories on shared storage.

Each function returns its job's output, read back from storage.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapledger.jobs.backfill import DailyProjection
from tapledger.jobs.compaction import EventTable
from tapledger.jobs.csv_load import load_feed, quarantine_lines
from tapledger.jobs.incremental import IncrementalProjection
from tapledger.jobs.ledger_table import LedgerTable
from tapledger.jobs.marketing_report import build_projection, run_marketing_report
from tapledger.jobs.report_runs import ReportArchive
from tapledger.jobs.retention import RetainedTables
from tapledger.jobs.sampling import count_sample_rows_per_user, write_user_sample
from tapledger.operators.attribution.projection import purchase_projection
from tapledger.operators.attribution.queries import folded_projection
from tapledger.operators.attribution.sequence import attribute_by_sequence
from tapledger.operators.events.prepare import prepare_clicks
from tapledger.operators.reports.campaigns import top_campaigns
from tapledger.operators.reports.channels import top_channels
from tapledger.operators.reports.combined import COMBINED_REPORT_SCHEMA, union_reports
from tapledger.operators.reports.queries import channel_engagement
from tapledger.plans.lineage import materialize, new_scratch_dir
from tapledger.sources.csv_feeds import CLICKSTREAM_FEED, PURCHASES_FEED, Feed
from tapledger.sources.csv_reports import (
    ESCAPE_CHARS,
    read_report,
    read_raw_report,
    write_report,
)
from tapledger.sources.replay import build_delivery_filters, restore_csv_files
from tapledger.sources.tables import (
    read_archived_lines,
    read_clickstream,
    read_purchase_updates,
    read_purchases,
)

FIRST_RUN_CUTOFF = datetime(2025, 4, 14, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2025, 4, 14, tzinfo=UTC)
PUBLICATION_CUTOFF = datetime(2025, 5, 5, tzinfo=UTC)


def _restore_csv_folder(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    lines = read_archived_lines(spark, data_dir, feed.name)
    return restore_csv_files(
        lines, feed.header, new_scratch_dir(spark, f"{feed.name}-csv")
    )


def _restore_csv_folders(spark: SparkSession, data_dir: str) -> list[str]:
    return [
        _restore_csv_folder(spark, data_dir, feed)
        for feed in (CLICKSTREAM_FEED, PURCHASES_FEED)
    ]


def _load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return load_feed(
        spark,
        _restore_csv_folder(spark, data_dir, feed),
        feed,
        new_scratch_dir(spark, feed.name),
    ).accepted


def clickstream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clickstream CSV files into a typed table, dropping records with an invalid timestamp."""
    return _load(spark, data_dir, CLICKSTREAM_FEED)


def purchases_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger CSV files into a typed table, dropping records with an invalid timestamp, cost or flag."""
    return _load(spark, data_dir, PURCHASES_FEED)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines from both feeds, each with its location and first invalid value."""
    quarantine_dir = new_scratch_dir(spark, "quarantine")
    clickstream, purchases = (
        quarantine_lines(
            read_archived_lines(spark, data_dir, feed.name), feed, quarantine_dir
        )
        for feed in (CLICKSTREAM_FEED, PURCHASES_FEED)
    )
    return clickstream.unionByName(purchases)


def projection_job_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the projection from CSV files, attributing each purchase to the sessions that contain it."""
    return build_projection(
        spark, *_restore_csv_folders(spark, data_dir), policy="interval"
    )


def projection_job_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the projection from CSV files, attributing each purchase by the order of its user's events."""
    return build_projection(
        spark, *_restore_csv_folders(spark, data_dir), policy="sequence"
    )


def marketing_report_job(
    spark: SparkSession,
    data_dir: str,
    policy: str = "interval",
    form: str = "dataframe",
) -> DataFrame:
    """Write the top campaigns and top channels CSV reports from the CSV feeds and return their union."""
    output_dirs = new_scratch_dir(spark, "top-campaigns"), new_scratch_dir(
        spark, "top-channels"
    )
    reports = run_marketing_report(
        spark,
        *_restore_csv_folders(spark, data_dir),
        *output_dirs,
        policy=policy,
        form=form,
    )
    return union_reports(reports.campaigns, reports.channels)


def marketing_report_job_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marketing report job with the sequence policy and the SQL report implementations."""
    return marketing_report_job(spark, data_dir, policy="sequence", form="sql")


def report_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full channel report over a top-channels report in each save mode and return the stored rows."""
    new_report = materialize(channel_engagement(spark, data_dir))
    old_report = new_report.filter(col("channelRate") == 1)

    def republish(mode: str) -> DataFrame:
        output_dir = new_scratch_dir(spark, f"channels-{mode}")
        write_report(old_report, output_dir)
        write_rejected = False
        try:
            write_report(new_report, output_dir, mode)
        except FileExistsError:
            write_rejected = True
        reloaded_df = read_report(spark, output_dir, new_report.schema)
        return reloaded_df.select(
            lit(mode).alias("saveMode"), "*", lit(write_rejected).alias("refused")
        )

    return reduce(
        DataFrame.unionByName,
        map(republish, ("overwrite", "append", "ignore", "error")),
    )


def report_csv_quoting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both reports in each quoting style and return their rows with both the parsed and the raw CSV IDs."""
    projection = materialize(folded_projection(spark, data_dir))

    def round_trip(report: DataFrame, quoting: str) -> DataFrame:
        output_dir = new_scratch_dir(spark, f"report-{quoting}")
        write_report(report, output_dir, quoting=quoting)
        reloaded_df = read_raw_report(spark, output_dir, report.schema, quoting)
        dimensions = (
            name for name in ("campaign", "channel") if f"{name}Id" in report.columns
        )
        raw_id_columns = (
            col(f"written.{name}Id").alias(f"{name}Text") for name in dimensions
        )
        return reloaded_df.select(
            lit(quoting).alias("quoting"), *report.columns, *raw_id_columns
        )

    campaigns, channels = (
        reduce(
            DataFrame.union,
            (round_trip(build_report(projection), quoting) for quoting in ESCAPE_CHARS),
        )
        for build_report in (top_campaigns, top_channels)
    )
    raw_id_names = ("campaignText", "channelText")
    return union_reports(campaigns, channels, "quoting", *raw_id_names).select(
        "quoting", *COMBINED_REPORT_SCHEMA.names, *raw_id_names
    )


def report_job_restart(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Simulate a failure and restart; the report archive must match the result of two uninterrupted runs.

    Run ``first`` covers the rows received before ``cutoff``. Run ``second`` covers all rows; it is
    interrupted after its first write, restarted, and then resubmitted.
    """
    events = read_clickstream(spark, data_dir)
    purchases = read_purchases(spark, data_dir)
    archive = ReportArchive(spark, new_scratch_dir(spark, "report-runs"))
    is_before_cutoff = col("receivedAt") < cutoff
    archive.submit(
        "first", events.filter(is_before_cutoff), purchases.filter(is_before_cutoff)
    )
    next(archive.steps("second", events, purchases))
    archive.submit("second", events, purchases)
    archive.submit("second", events, purchases)
    return archive.reports()


def clickstream_compaction(
    spark: SparkSession, data_dir: str, num_deliveries: int = 3
) -> DataFrame:
    """Merge clickstream deliveries into the day-partitioned event table, replaying the last delivery."""
    events = read_clickstream(spark, data_dir)
    table = EventTable(spark, new_scratch_dir(spark, "events-by-day"))
    delivery_filters = build_delivery_filters(num_deliveries, events)
    for delivery_filter in (*delivery_filters, delivery_filters[-1]):
        table.merge(events.filter(delivery_filter))
    return table.events()


def incremental_projection(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Build the projection incrementally from batches of both tables, replaying the first batch at the end."""
    events = read_clickstream(spark, data_dir)
    purchases = read_purchases(spark, data_dir)
    table = IncrementalProjection(spark, new_scratch_dir(spark, "projection"))
    batch_filters = build_delivery_filters(num_batches, events, purchases)
    for batch_id in (*range(num_batches), 0):
        table.apply(
            batch_id,
            events.filter(batch_filters[batch_id]),
            purchases.filter(batch_filters[batch_id]),
        )
    return table.projection()


def late_data_backfill(
    spark: SparkSession, data_dir: str, cutoff: datetime = PUBLICATION_CUTOFF
) -> DataFrame:
    """Publish the daily partitions as of ``cutoff``, backfill late-arriving data, and return a per-day summary.

    The projection uses the sequence policy.
    """

    def project(events: DataFrame, purchases: DataFrame) -> DataFrame:
        purchases_before_cutoff = purchases.filter(col("purchaseTime") < cutoff)
        return purchase_projection(
            purchases_before_cutoff, attribute_by_sequence(prepare_clicks(events))
        )

    tables = read_clickstream(spark, data_dir), read_purchases(spark, data_dir)
    daily_projection = DailyProjection(
        spark, new_scratch_dir(spark, "projection-by-day")
    )
    daily_projection.publish(
        project(*(df.filter(col("receivedAt") < cutoff) for df in tables))
    )
    return daily_projection.backfill(project(*tables))


def ledger_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert all corrections in batches, newest first (the worst-case order), and return the stored ledger."""
    ledger = LedgerTable(spark, new_scratch_dir(spark, "ledger"))
    ledger.load(read_purchases(spark, data_dir))
    updates = read_purchase_updates(spark, data_dir)
    for batch_filter in reversed(
        build_delivery_filters(num_batches, updates, time="updatedAt")
    ):
        ledger.merge(updates.filter(batch_filter))
    return ledger.purchases()


def user_history_sample(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a deterministic sample of users with all their events and ledger rows, and count both per user."""
    events = read_clickstream(spark, data_dir)
    purchases = read_purchases(spark, data_dir)
    return count_sample_rows_per_user(
        write_user_sample(
            events, purchases, new_scratch_dir(spark, "user-sample"), share, seed
        )
    )


def dormant_user_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Publish the tables without users last seen before ``cutoff``, and return the archived and remaining totals."""
    events = read_clickstream(spark, data_dir)
    purchases = read_purchases(spark, data_dir)
    tables = RetainedTables(new_scratch_dir(spark, "retained"), events, purchases)
    tables.erase_dormant(cutoff)
    return tables.figures()
