"""Tests that table maintenance jobs leave unaffected data untouched and recover from failures."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, spark_partition_id

from tapledger import attribute_by_interval, prepare_clicks, purchase_projection
from tapledger.jobs import compaction
from tapledger.jobs.backfill import DailyProjection
from tapledger.jobs.compaction import EventTable
from tapledger.jobs.incremental import IncrementalProjection
from tapledger.jobs.ledger_table import LedgerTable
from tapledger.jobs.report_runs import ReportArchive
from tapledger.jobs.retention import RetainedTables
from tapledger.schemas import PROJECTION_SCHEMA, PURCHASE_UPDATES_SCHEMA
from tapledger.sources import filesystem, manifest
from tapledger.sources.change_log import (
    BUCKETS_CONF,
    WEIGHT_COLUMN,
    ChangeLog,
    TableSpec,
    expand_by_weight,
    as_inserts,
    as_retractions,
)
from tapledger.sources.parquet import read_folders
from tapledger.sources.replay import build_delivery_filters
from tapledger.sources.tables import read_clickstream, read_purchases
from tests.compare import assert_rows_equal, collect_rows
from tests.files import crash, snapshot
from tests.settings import session_setting
from tests.stories import (
    START,
    time_at,
    make_event,
    create_events_df,
    create_ledger_df,
    parse_events,
    table,
)


def test_change_log_exposes_only_committed_batches_across_snapshots(spark, tmp_path):
    def open_change_log() -> ChangeLog:
        return ChangeLog(
            spark, str(tmp_path), {"numbers": TableSpec(spark.range(0).schema, "id")}
        )

    with pytest.raises(RuntimeError), open_change_log().batch("day 1/2") as batch:
        batch.write("numbers", as_inserts(spark.range(100, 103)))
        crash()
    assert_rows_equal(open_change_log().rows("numbers"), [])
    batches = {
        "day 1/2": as_inserts(spark.range(3)),
        "*": as_retractions(as_inserts(spark.range(1))),
        7: as_inserts(spark.range(2, 4)),
    }
    for batch_id, changes_df in batches.items():
        with open_change_log().batch(batch_id) as batch:
            batch.write("numbers", changes_df)
        open_change_log().snapshot()
    assert_rows_equal(open_change_log().rows("numbers"), [(1,), (2,), (2,), (3,)])
    assert_rows_equal(
        open_change_log().rows("numbers", keys=spark.range(2, 3)), [(2,), (2,)]
    )
    assert_rows_equal(open_change_log().changes("numbers"), [(1, 1), (2, 2), (3, 1)])
    with pytest.raises(ValueError, match="finished"), open_change_log().batch(
        "day 1/2"
    ):
        pass


def test_large_weight_is_fully_expanded_across_tasks(spark):
    expanded_df = expand_by_weight(
        spark.range(1).withColumn(WEIGHT_COLUMN, lit(2_500_001))
    )
    partition_sizes = [
        size
        for _, size in collect_rows(expanded_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 2_500_001
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize(
    ("day", "reads_history"), [(1, False), (-1, True)], ids=["in order", "late"]
)
def test_single_user_batch_reads_one_partition_per_table(
    spark, tmp_path, monkeypatch, day, reads_history
):
    incremental = IncrementalProjection(spark, str(tmp_path))
    history = [
        row
        for user in range(40)
        for row in parse_events(f"O1 P{user} C99", f"user{user}")
    ]
    with session_setting(spark, BUCKETS_CONF, "5"):
        incremental.apply(
            0,
            create_events_df(spark, history),
            create_ledger_df(spark, **{f"P{user}": 1.0 for user in range(40)}),
        )
    existing_partitions = {str(folder) for folder in tmp_path.glob("_data/*/*/*=*")}
    read_partitions = set()

    def spy_read_folders(session, folders, schema):
        read_partitions.update(existing_partitions.intersection(folders))
        return read_folders(session, folders, schema)

    monkeypatch.setattr(manifest, "read_folders", spy_read_folders)
    session_events = [
        make_event("user7", code, time_at(days=day)) for code in ("O5", "P100", "C6")
    ]
    incremental.apply(
        1, create_events_df(spark, session_events), create_ledger_df(spark, P100=2.0)
    )
    tables_read = sorted(Path(folder).parts[-3] for folder in read_partitions)
    assert tables_read == [
        "attributions",
        *["events"] * reads_history,
        "ledger",
        "tails",
    ]
    assert incremental.projection().count() == 41


def test_incremental_projection_matches_full_recompute_after_each_batch(
    spark, messy_data, tmp_path
):
    # Session boundaries with null timestamps force a user's full history to be reprocessed.
    # Exclude them so that batches resume from each user's anchor.
    events_df = read_clickstream(spark, messy_data).filter(col("eventTime") > START)
    purchases_df = read_purchases(spark, messy_data)
    incremental = IncrementalProjection(spark, str(tmp_path))
    cumulative_filter = lit(False)
    for batch_id, batch_filter in enumerate(
        build_delivery_filters(5, events_df, purchases_df)
    ):
        incremental.apply(
            batch_id, events_df.filter(batch_filter), purchases_df.filter(batch_filter)
        )
        cumulative_filter |= batch_filter
        attributions_df = attribute_by_interval(
            prepare_clicks(events_df.filter(cumulative_filter))
        )
        assert_rows_equal(
            incremental.projection(),
            purchase_projection(
                purchases_df.filter(cumulative_filter), attributions_df
            ),
        )


def test_failed_batch_is_not_visible_and_late_session_boundary_retracts_rows(
    spark, tmp_path, monkeypatch
):
    incremental = IncrementalProjection(spark, str(tmp_path))
    empty_ledger_df = create_ledger_df(spark)
    open_event, purchase_event, close_event = parse_events("O1 P2 C3")
    incremental.apply(
        "a",
        create_events_df(spark, [open_event, purchase_event]),
        create_ledger_df(spark, P2=5.0),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(filesystem, "publish_text", crash)
        incremental.apply("b", create_events_df(spark, [close_event]), empty_ledger_df)
    assert incremental.projection().isEmpty()

    incremental.apply("b", create_events_df(spark, [close_event]), empty_ledger_df)
    files_before = snapshot(tmp_path)
    incremental.apply("b", create_events_df(spark, [close_event]), empty_ledger_df)
    assert snapshot(tmp_path) == files_before
    assert_rows_equal(
        incremental.projection().select("purchaseId", "sessionId"), [("P2", "1")]
    )

    incremental.apply(
        "c", create_events_df(spark, [make_event("ann", "C0", None)]), empty_ledger_df
    )
    assert incremental.projection().isEmpty()
    assert files_before.items() <= snapshot(tmp_path).items()


def test_merge_rewrites_only_affected_partitions_with_one_file_each(spark, tmp_path):
    event_table = EventTable(spark, str(tmp_path / "events"))
    first_batch = [
        make_event("ann", "S1", START),
        make_event("ann", "S2", time_at(days=1)),
        make_event("bo", "S3", None),
    ]
    event_table.merge(create_events_df(spark, first_batch))
    first_day_files = snapshot(Path(event_table.table.folders()["2025-03-03"]))
    redelivered_at = time_at(days=9)
    second_batch = [
        make_event("ann", "S2", time_at(days=1), redelivered_at),
        make_event("bo", "S3", None, redelivered_at),
        make_event("cy", "S2", time_at(days=1)),
    ]
    event_table.merge(create_events_df(spark, second_batch).repartition(3))
    assert_rows_equal(
        event_table.events().select("userId", "firstReceived", "lastReceived"),
        [
            ("ann", START, START),
            ("ann", time_at(days=1), redelivered_at),
            ("bo", START, redelivered_at),
            ("cy", time_at(days=1), time_at(days=1)),
        ],
    )
    assert snapshot(Path(event_table.table.folders()["2025-03-03"])) == first_day_files
    assert [
        len(list(Path(partition_dir).glob("part-*")))
        for partition_dir in event_table.table.folders().values()
    ] == [1, 1, 1]


def create_search_events(spark, count: int, event_id=None):
    """Create ``count`` search events on one day, sharing ``event_id`` if given and with unique IDs otherwise."""
    template_df = create_events_df(spark, [make_event("ann", "S1", START)])
    return (
        spark.range(count)
        .crossJoin(template_df)
        .withColumn("eventId", col("id") if event_id is None else lit(event_id))
    )


def count_merge_shuffle_rows(event_table: EventTable, batch_df) -> int:
    spark_context = batch_df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    spark_context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        event_table.merge(batch_df)
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    spark_context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    status_store = spark_context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, a skipped stage may be evicted from the status store immediately.
    retained_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in retained_stage_ids
    )


def test_merge_shuffles_each_event_once(spark, tmp_path):
    event_table = EventTable(spark, str(tmp_path))
    assert (
        5_000
        <= count_merge_shuffle_rows(event_table, create_search_events(spark, 5_000))
        < 6_000
    )
    assert event_table.events().count() == 5_000


def test_merge_deduplicates_heavily_repeated_events_before_shuffle(spark, tmp_path):
    event_table = EventTable(spark, str(tmp_path))
    assert (
        11
        <= count_merge_shuffle_rows(
            event_table,
            create_search_events(spark, 400_000, 7).union(
                create_search_events(spark, 10)
            ),
        )
        < 1_000
    )
    assert_rows_equal(
        event_table.events().select("eventId"),
        [(str(event_id),) for event_id in range(10)],
    )


def test_merge_splits_large_partition_into_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "ROWS_PER_FILE", 100)
    event_table = EventTable(spark, str(tmp_path))
    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        for count in (150, 200):
            event_table.merge(create_search_events(spark, count))
    assert_rows_equal(
        event_table.events().select("eventId"),
        [(str(event_id),) for event_id in range(200)],
    )
    assert len(event_table.events().inputFiles()) == 2


@pytest.mark.parametrize("step", ["matching_names", "publish_text", "publish"])
def test_merge_failure_at_any_step_loses_no_data(spark, tmp_path, monkeypatch, step):
    first_df, second_df = (
        create_events_df(spark, [row]) for row in parse_events("S1 S2")
    )
    EventTable(spark, str(tmp_path)).merge(first_df)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(filesystem, step, crash)
        EventTable(spark, str(tmp_path)).merge(second_df)
    reopened_table = EventTable(spark, str(tmp_path))
    assert_rows_equal(reopened_table.events().select("eventId"), [("1",)])
    reopened_table.merge(second_df)
    assert_rows_equal(reopened_table.events().select("eventId"), [("1",), ("2",)])


def test_erasure_recovers_from_failure_and_accumulates_totals_across_cutoffs(
    spark, tmp_path, monkeypatch
):
    rows = (
        parse_events("O1 P2 P3 C4")
        + parse_events("O1 P3 C4", "bo")
        + parse_events("S1", None)
        + [make_event("bo", "S5", None, time_at(days=1))]
    )
    tables = RetainedTables(
        str(tmp_path),
        create_events_df(spark, rows),
        create_ledger_df(spark, P2=1.0, P3=2.0, P9=9.0),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(filesystem, "publish", crash)
        tables.erase_dormant(time_at(days=1))
    for _ in range(2):
        tables.erase_dormant(time_at(days=1))
    assert_rows_equal(
        tables.figures(), [("campaign O1", "channel O1", 2, 3.0, 1, 2.0, 5, 2)]
    )
    tables.erase_dormant(time_at(days=2))
    assert_rows_equal(
        tables.figures(), [("campaign O1", "channel O1", 3, 5.0, 0, 0.0, 1, 1)]
    )


def test_stale_update_does_not_overwrite_newer_update_or_delete(spark, tmp_path):
    def create_updates_df(*changes):
        rows = [
            (purchase_id, START, cost, True, cost is None, time_at(days=day), update_id)
            for update_id, purchase_id, cost, day in changes
        ]
        return table(spark, PURCHASE_UPDATES_SCHEMA, rows)

    ledger = LedgerTable(spark, str(tmp_path / "ledger"))
    newer_updates_df = create_updates_df(
        (5, "gone", None, 2),
        (6, "repriced", 6.0, 1),
        (7, "restored", 7.0, 2),
        (8, "unknown", None, 1),
    )
    ledger.merge(newer_updates_df)
    ledger.compact()
    ledger.load(create_ledger_df(spark, gone=1.0, repriced=1.0, restored=1.0, kept=1.0))
    ledger.merge(
        create_updates_df(
            (9, "gone", 9.0, 1), (2, "repriced", 2.0, 1), (3, "restored", None, 1)
        )
    )
    ledger.merge(newer_updates_df)
    assert_rows_equal(
        ledger.purchases().select("purchaseId", "billingCost", "updateId"),
        [("repriced", 6.0, 6), ("restored", 7.0, 7), ("kept", 1.0, None)],
    )


def test_backfill_overwrites_only_changed_partitions_and_drops_empty_ones(
    spark, tmp_path
):
    def create_projection_df(*days):
        return table(
            spark,
            PROJECTION_SCHEMA,
            [("p", time_at(days=day), 2.0, True, None, None, None) for day in days],
        )

    daily_projection = DailyProjection(spark, str(tmp_path / "daily"))
    daily_projection.publish(create_projection_df(0, 1, 2))
    first_day_files = snapshot(Path(daily_projection.table.folders()["2025-03-03"]))
    assert_rows_equal(
        daily_projection.backfill(create_projection_df(0, 1, 1, 3)),
        [
            (date(2025, 3, 3), 1, 1, False, 2.0),
            (date(2025, 3, 4), 1, 2, True, 4.0),
            (date(2025, 3, 5), 1, 0, True, 0.0),
            (date(2025, 3, 6), 0, 1, True, 2.0),
        ],
    )
    assert_rows_equal(
        DailyProjection(spark, str(tmp_path / "daily")).rows().drop("purchaseDate"),
        create_projection_df(0, 1, 1, 3),
    )
    assert "2025-03-05" not in daily_projection.table.folders()
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path / "daily"), recursiveFileLookup=True)
    daily_projection.backfill(create_projection_df(0, 2, 2))
    assert_rows_equal(
        daily_projection.rows().drop("purchaseDate"), create_projection_df(0, 2, 2)
    )
    assert (
        snapshot(Path(daily_projection.table.folders()["2025-03-03"]))
        == first_day_files
    )


def test_interrupted_report_run_is_not_visible_until_retry_completes(spark, tmp_path):
    archive = ReportArchive(spark, str(tmp_path))
    events_df = create_events_df(spark, parse_events("O1 P2 C3"))
    archive.submit("001", events_df, create_ledger_df(spark, P2=1.0))
    first_run_files = snapshot(tmp_path / "top_campaigns" / "run=001")
    assert (
        next(archive.steps("week 2/25", events_df, create_ledger_df(spark, P2=2.0)))
        == "top_campaigns"
    )
    assert_rows_equal(archive.reports().select("runId").distinct(), [("001",)])

    # The purchase is no longer confirmed on retry, so the campaign report from the interrupted attempt is stale.
    archive.submit(
        "week 2/25",
        events_df,
        create_ledger_df(spark, P2=2.0).withColumn("isConfirmed", lit(False)),
    )
    files_after_retry = snapshot(tmp_path)
    archive.submit("week 2/25", events_df, create_ledger_df(spark, P2=3.0))
    assert (
        snapshot(tmp_path) == files_after_retry
        and first_run_files.items() <= files_after_retry.items()
    )
    assert_rows_equal(
        archive.reports().select("runId", "report", "revenue"),
        [
            ("001", "top_campaigns", 1.0),
            ("001", "top_channels", None),
            ("week 2/25", "top_channels", None),
        ],
    )
