"""Tests for streaming jobs across micro-batches: buffering, state eviction, quarantine and failure recovery."""

from __future__ import annotations

from datetime import timedelta
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import TimestampType

from tapledger import attribute_by_sequence, prepare_clicks
from tapledger.schemas import (
    DELIVERED_EVENTS_SCHEMA,
    DELIVERED_PURCHASES_SCHEMA,
    PURCHASE_UPDATES_SCHEMA,
    build_schema,
)
from tapledger.sources import filesystem
from tapledger.sources.csv_feeds import CLICKSTREAM_FEED, stream_records
from tapledger.streaming.feeds import LandingFolder, BatchAlignedLandingFolder
from tapledger.streaming.ingest import CsvIngest, EventDeduplication
from tapledger.streaming.job import STREAMING_CONFIG, LateRowsError
from tapledger.streaming.matching import PurchaseMatching
from tapledger.streaming.queries import replay
from tapledger.streaming.reports import StreamingLedgerTotals, StreamingMarketingReports
from tapledger.streaming.sessions import (
    StreamingSequenceAttribution,
    StreamingSessionFrames,
)
from tapledger.streaming.windows import AbandonedVisits, CampaignTraffic
from tests.compare import assert_rows_equal
from tests.files import crash, write_csv_files
from tests.stages import recorded_stages
from tests.stories import (
    START,
    time_at,
    make_event,
    create_events_df,
    create_ledger_df,
    parse_events,
    table,
)


@pytest.fixture
def live(spark, tmp_path):
    """Return a factory that creates a job and a function that writes rows to its input feeds and processes them."""

    def create_job(job_class, *schemas, **options):
        job = job_class(spark, str(tmp_path / "job"))
        feed_schemas = schemas or (DELIVERED_EVENTS_SCHEMA,)
        folders = [
            LandingFolder(spark, f"{tmp_path}/feed{i}", schema, **options)
            for i, schema in enumerate(feed_schemas)
        ]

        def ingest(*batches):
            for folder, schema, rows in zip(folders, feed_schemas, batches):
                folder.deliver(table(spark, schema, rows))
            job.catch_up(*(folder.stream() for folder in folders))

        return job, ingest

    return create_job


def count_state_rows(job) -> int:
    return (
        job.spark.read.format("statestore").load(f"{job.path}/checkpoints/main").count()
    )


def commit_and_crash(
    spark, path: str, text: str, commit=filesystem.publish_text
) -> None:
    """Fail after the batch is committed but before Spark checkpoints it, forcing Spark to replay the batch."""
    commit(spark, path, text)
    crash()


def test_csv_ingest_reads_each_file_once_and_quarantines_bad_records(spark, tmp_path):
    job = CsvIngest(spark, str(tmp_path / "job"))
    header = CLICKSTREAM_FEED.header
    purchase = 'ann,e1,2025-03-03 0:00:00,purchase,"{{""purchase_id"": ""p1""}}"'
    for name, lines in {
        "a": [header, purchase, "bo,e2,soon,app_close,"],
        "b": [header, purchase],
    }.items():
        job.catch_up(
            stream_records(
                spark,
                write_csv_files(tmp_path / "inbox", **{name: lines}),
                CLICKSTREAM_FEED,
            )
        )
    assert_rows_equal(
        job.result().select("eventTime", "purchaseId"), [(START, "p1")] * 2
    )
    assert_rows_equal(
        job.rejected().select("fileName", "badValue"), [("a.csv", "soon")]
    )


def test_deduplication_retains_state_while_duplicates_can_arrive_on_time(live):
    job, ingest = live(EventDeduplication)
    day_1 = time_at(days=1)
    ingest(
        [
            make_event("ann", "S1", START, time_at(days=-1)),
            make_event("bo", "S2", time_at(days=2), day_1),
        ]
    )
    ingest(
        [
            make_event("ann", "S1", START, day_1),
            make_event("cy", "S3", START, day_1),
            make_event("di", "S4", None, day_1),
        ]
    )
    ingest(
        [
            make_event("ann", "S1", START, time_at(days=9)),
            make_event("ed", "S5", time_at(days=9)),
        ]
    )
    assert_rows_equal(job.result().select("eventId"), [("1",), ("2",), ("3",), ("5",)])
    assert_rows_equal(job.untimely().select("eventId"), [("1",), ("4",)])
    assert count_state_rows(job) == 1
    assert all(job.spark.conf.get(key, None) is None for key in STREAMING_CONFIG)


def test_out_of_order_arrivals_raise_instead_of_being_silently_dropped(
    spark, live, tmp_path
):
    job, ingest = live(EventDeduplication)
    ingest([make_event("ann", "S1", time_at(days=9))])
    with pytest.raises(ValueError, match="go back before"):
        ingest([make_event("ann", "S2", START)])
    create_events_df(spark, [make_event("ann", "S2", START)]).write.parquet(
        f"{tmp_path}/feed0/smuggled"
    )
    with pytest.raises(LateRowsError):
        ingest()


def test_window_counts_update_immediately_and_expired_state_is_evicted(live):
    job, ingest = live(CampaignTraffic)
    ingest([make_event("ann", "O1", time_at(minutes=30))])
    assert_rows_equal(
        job.result().select("windowStart", "openCount"),
        [(START, 1), (time_at(minutes=30), 1)],
    )
    ingest(
        [
            make_event("bo", "O1", time_at(minutes=29), time_at(hours=9)),
            make_event("cy", "O1", time_at(days=9)),
        ]
    )
    early_windows_df = (
        job.result()
        .filter(col("windowStart") < time_at(days=1))
        .select("windowStart", "openCount")
    )
    assert_rows_equal(
        early_windows_df,
        [(time_at(minutes=-30), 1), (START, 2), (time_at(minutes=30), 1)],
    )
    assert count_state_rows(job) == 2


def test_delayed_event_merges_two_visits_before_either_is_emitted(live):
    job, ingest = live(AbandonedVisits)
    ingest(
        [
            make_event("ann", "V1", START),
            make_event("ann", "V3", time_at(hours=1)),
            *parse_events("V1 P2", user="bo"),
        ]
    )
    assert job.result().isEmpty()
    ingest(
        [
            make_event("ann", "S2", time_at(minutes=30), time_at(hours=20)),
            make_event("cy", "V9", time_at(days=9)),
        ]
    )
    assert_rows_equal(job.result(), [("ann", START, time_at(hours=1), 3, 2)])


def test_unmatched_event_is_emitted_only_after_watermark_passes(live):
    job, ingest = live(
        PurchaseMatching, DELIVERED_EVENTS_SCHEMA, DELIVERED_PURCHASES_SCHEMA
    )
    ingest(parse_events("P1=P2"), [("P3", START, 3.0, True, START)])
    assert job.result().isEmpty()
    ingest(
        [
            make_event("ann", "P3", time_at(hours=-1), time_at(hours=20)),
            make_event("ann", "P8", time_at(days=9)),
        ],
        [
            ("P1", time_at(hours=1), 1.0, True, time_at(hours=20)),
            ("P9", time_at(days=9), 9.0, True, time_at(days=9)),
        ],
    )
    assert_rows_equal(
        job.result().select("purchaseId", "isMatched"),
        [("P1", True), ("P2", False), ("P3", True)],
    )


@pytest.mark.parametrize(
    ("failing", "end_seen"),
    [(crash, None), (commit_and_crash, time_at(days=4, hours=1))],
)
def test_session_state_persists_across_batches_and_crash_recovery(
    live, monkeypatch, failing, end_seen
):
    job, ingest = live(StreamingSessionFrames)
    ingest([make_event("ann", "O1", START), make_event("ann", "O3", time_at(days=5))])
    assert_rows_equal(job.result().select("sessionId", "endTime"), [("1", None)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(filesystem, "publish_text", failing)
        ingest(
            [
                make_event("ann", "C2", time_at(days=4, hours=1), time_at(days=5)),
                make_event("bo", "C9", time_at(days=9)),
            ]
        )
    assert_rows_equal(job.result().filter("num = 1").select("endTime"), [(end_seen,)])
    ingest()
    assert_rows_equal(
        job.result().select("num", "endTime"),
        [(1, time_at(days=4, hours=1)), (3, None)],
    )


def get_buffered_event_ids(job):
    """Return the IDs of all events the job has ever buffered."""
    return job.spark.read.parquet(
        f"{job.path}/_data/waiting", recursiveFileLookup=True
    ).select("eventId")


def test_buffers_only_last_two_days_of_session_boundaries_from_backlog(live):
    job, ingest = live(StreamingSessionFrames)
    ingest(parse_events("O1 C2 O3 C4 O5=O5=O5", pace=timedelta(days=3)))
    assert_rows_equal(
        job.result().select("num", "endTime"),
        [(1, time_at(days=3)), (3, time_at(days=9))],
    )
    assert_rows_equal(get_buffered_event_ids(job), [("5",)] * 3)
    ingest([make_event("ann", "C6", time_at(days=12, hours=5))])
    job.compact()
    for hours in (1, 6):
        ingest([make_event("bo", "C7", time_at(days=14, hours=hours))])
    expected_end_times = [
        (1, time_at(days=3)),
        (3, time_at(days=9)),
        (5, time_at(days=12)),
        (7, time_at(days=12, hours=5)),
    ]
    assert_rows_equal(job.result().select("num", "endTime"), expected_end_times)


def test_session_boundary_behind_watermark_fails_job_once(spark, live, tmp_path):
    job, ingest = live(StreamingSessionFrames)
    ingest([make_event("ann", "O1", time_at(days=9))])
    create_events_df(spark, [make_event("ann", "O2", START)]).write.parquet(
        f"{tmp_path}/feed0/smuggled"
    )
    with pytest.raises(LateRowsError, match="1 row"):
        ingest()
    ingest([make_event("bo", "C3", time_at(days=20))])
    assert_rows_equal(job.result().select("num", "sessionId"), [(1, "1")])


def test_streaming_attribution_matches_batch_for_seven_event_sequences(spark, tmp_path):
    sequences = [
        " ".join(f"{code}{i}" for i, code in enumerate((*codes, "P")))
        for codes in product("OPC", repeat=6)
    ]
    events_df = create_events_df(
        spark,
        [
            row
            for seq in sequences
            for row in parse_events(seq, seq, pace=timedelta(days=3))
        ],
    )
    streamed_df = replay(
        StreamingSequenceAttribution(spark, str(tmp_path)), events_df, waves=3
    )
    assert_rows_equal(streamed_df, attribute_by_sequence(prepare_clicks(events_df)))


def test_late_session_boundary_removes_campaign_from_both_reports(live):
    job, ingest = live(
        StreamingMarketingReports, DELIVERED_EVENTS_SCHEMA, DELIVERED_PURCHASES_SCHEMA
    )
    purchases = [
        (purchase_id, START, cost, True, START)
        for purchase_id, cost in {"P2": 5.0, "P5": 7.0, "P7": None}.items()
    ]
    ingest(
        parse_events("O1 P2 C3 O4 P5 C6") + parse_events("O4 P7 C8", user="bo"),
        purchases,
    )
    assert_rows_equal(
        job.result().dropna(subset="revenue").select("revenue", "rate"),
        [(7.0, 1), (5.0, 2)],
    )
    ingest([make_event("ann", "C0", time_at(days=-30), time_at(days=30))], [])
    assert_rows_equal(
        job.result(),
        [
            ("top_campaigns", "campaign O4", None, None, 1),
            ("top_channels", "campaign O4", "channel O4", None, 1),
        ],
    )


def test_ledger_totals_are_idempotent_on_batch_replay(spark, live, monkeypatch):
    job, ingest = live(
        StreamingLedgerTotals,
        build_schema(PURCHASE_UPDATES_SCHEMA, receivedAt=TimestampType()),
    )
    job.load(create_ledger_df(spark, a=1.0, b=2.0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(filesystem, "publish_text", commit_and_crash)
        ingest(
            [
                (
                    "a",
                    time_at(days=1),
                    10.0,
                    True,
                    False,
                    time_at(days=9),
                    2,
                    time_at(days=9),
                )
            ]
        )
    next_updates = [
        ("a", START, 99.0, True, False, time_at(days=8), 1),
        ("b", None, None, None, True, time_at(days=9), 3),
    ]
    ingest([(*update, time_at(days=10)) for update in next_updates])
    assert_rows_equal(job.result(), [(time_at(days=1).date(), 1, 1, 10.0)])
    assert_rows_equal(job.purchases().select("purchaseId", "updateId"), [("a", 2)])


def test_purchase_backlog_is_attributed_without_buffering(live):
    job, ingest = live(StreamingSequenceAttribution)
    ingest(parse_events("O1 P2 C3 P4 P6", pace=timedelta(days=3)))
    assert_rows_equal(get_buffered_event_ids(job), [("6",)])
    ingest(
        [
            make_event("ann", "P5", time_at(days=12), time_at(days=13)),
            make_event("bo", "C7", time_at(days=20)),
        ]
    )
    assert_rows_equal(
        job.result().select("purchaseId", "sessionId"),
        [("P2", "1"), ("P4", "1"), ("P5", "1")],
    )


def test_replay_does_not_shuffle_events_ignored_by_job(spark, tmp_path):
    searches_df = spark.range(50_000).select(
        lit("bo").alias("userId"),
        col("id").cast("string").alias("eventId"),
        lit(START).alias("eventTime"),
        lit("search_product").alias("eventType"),
        lit(START).alias("receivedAt"),
    )
    events_df = create_events_df(
        spark,
        [
            *parse_events("O1 P2 C3 P4", pace=timedelta(days=3)),
            make_event("bo", "S5", None, START),
        ],
    )
    job = StreamingSequenceAttribution(spark, str(tmp_path))
    with recorded_stages(spark) as stages:
        attributed_df = replay(
            job, events_df.unionByName(searches_df, allowMissingColumns=True)
        )
    assert_rows_equal(
        attributed_df.select("purchaseId", "sessionId"), [("P2", "1"), ("P4", "1")]
    )
    assert_rows_equal(job.untimely().select("eventId"), [("5",)])
    assert 0 < sum(stage.rows_shuffled for stage in stages) < 5_000


def test_staged_batches_are_published_individually_in_arrival_order(spark, tmp_path):
    job = EventDeduplication(spark, f"{tmp_path}/job")
    folder = BatchAlignedLandingFolder(
        spark, f"{tmp_path}/feed", DELIVERED_EVENTS_SCHEMA
    )
    events_df = create_events_df(
        spark, parse_events("S1 S2 S3 S4", pace=timedelta(days=3))[::-1]
    )
    earlier_batch, empty_batch, later_batch = folder.draft(
        events_df, [col("eventId").isin(*ids) for ids in ("1", "9", "23")]
    )
    folder.publish(empty_batch)
    folder.publish(later_batch)
    with pytest.raises(ValueError, match="go back before"):
        folder.publish(earlier_batch)
    with pytest.raises(ValueError, match="within a delivery"):
        folder.stream(1)
    job.catch_up(folder.stream())
    assert_rows_equal(job.result().select("eventId"), [("2",), ("3",)])
