"""Tests for the interval and sequence attribution policies on well-formed and malformed event histories."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tapledger.operators.attribution.interval import attribute_by_interval
from tapledger.operators.attribution.projection import (
    resolve_attribution_policy,
    purchase_projection,
)
from tapledger.operators.attribution.sequence import (
    attribute_by_sequence,
    attribute_without_losses,
)
from tapledger.operators.attribution.transactions import (
    flatten_transactions,
    build_transaction_pages,
    user_transactions,
)
from tapledger.operators.events.prepare import prepare_clicks
from tapledger.operators.sessions.frames import session_frames
from tapledger.plans import hot_keys
from tapledger.schemas import DELIVERED_EVENTS_SCHEMA, PROJECTION_SCHEMA
from tapledger.sources.parquet import write_and_reload
from tests.compare import assert_rows_equal, run_reference_query, collect_rows
from tests.messy import write_table
from tests.settings import session_setting
from tests.stages import recorded_stages
from tests.stories import (
    START,
    time_at,
    make_event,
    create_events_df,
    create_ledger_df,
    parse_events,
)

# Maps each event history to its expected (interval, sequence) attributions, written as "purchase>session".
ATTRIBUTION_CASES = {
    "O1 P2 C3": ("2>1", "2>1"),
    "O1 P2 P3 C4": ("2>1 3>1", "2>1 3>1"),
    "O1 C2": ("", ""),
    "O1 P2": ("", "2>1"),
    "O1 P2 C3 P4": ("2>1", "2>1 4>1"),
    "O1 P2 C3 O4 C5 P6": ("2>1", "2>1 6>1"),
    "P1": ("", "1>1"),
    "O1 C2 P3": ("", "3>3"),
    "C1 P2": ("", "2>1"),
    "C1 C2 P3": ("", "3>3"),
    "C1 O2 P3 C4": ("", "3>2"),
    "O1 P2 O3 P4 C5": ("2>1", "2>1 4>3"),
    "O1 O2 C3 P4": ("", "4>1"),
    "O1 P2=C3": ("2>1", "2>1"),
    "O1=P2 C3": ("2>1", ""),
    "O1 C2=P3=O4 C5": ("3>1 3>4", ""),
    "O1 P2=C3=O4=C5=O6 C7": ("2>1 2>4 2>6", "2>1"),
}


def create_clicks_df(spark, rows):
    return prepare_clicks(create_events_df(spark, rows))


@pytest.mark.parametrize("slicing", ["whole", "by_range"], indirect=True)
@pytest.mark.parametrize(
    ("column", "policy"), list(enumerate(["interval", "sequence"]))
)
def test_attributes_purchases_in_malformed_histories(spark, slicing, column, policy):
    clicks_df = create_clicks_df(
        spark,
        [
            row
            for history in ATTRIBUTION_CASES
            for row in parse_events(history, user=history)
        ],
    )
    expected = [
        (history, f"P{pair[0]}", pair[2])
        for history, attributions in ATTRIBUTION_CASES.items()
        for pair in attributions[column].split()
    ]
    assert_rows_equal(
        resolve_attribution_policy(policy)(clicks_df).select(
            "userId", "purchaseId", "sessionId"
        ),
        expected,
    )


def test_all_eight_event_histories_match_stack_based_reference(spark, tmp_path):
    histories = [
        " ".join(f"{code}{i}" for i, code in enumerate((*event_codes, "P")))
        for event_codes in product("OPC", repeat=7)
    ]
    rows = [row for history in histories for row in parse_events(history, user=history)]
    write_table(tmp_path, "clickstream", DELIVERED_EVENTS_SCHEMA, rows)
    clicks_df = prepare_clicks(
        spark.read.parquet(str(tmp_path / "clickstream.parquet"))
    )
    assert_rows_equal(
        attribute_by_sequence(clicks_df),
        run_reference_query("attribute_by_sequence", str(tmp_path)),
    )


def test_policies_agree_on_well_formed_histories_in_any_row_order(spark, slicing):
    rng, rows = random.Random(8), []
    for user, num_sessions in {"guest": 60, "ann": 5, "bo": 1}.items():
        event_codes = "".join(
            "O" + "".join(rng.choices("SVP", k=rng.randrange(4))) + "C"
            for _ in range(num_sessions)
        )
        rows += parse_events(
            " ".join(f"{code}{i}" for i, code in enumerate(event_codes)), user
        )
    interval_rows = collect_rows(attribute_by_interval(create_clicks_df(spark, rows)))
    assert len(interval_rows) == sum(row[3] == "purchase" for row in rows)
    assert_rows_equal(
        attribute_by_sequence(
            create_clicks_df(spark, rng.sample(rows, len(rows))).repartition(3)
        ),
        interval_rows,
    )


def test_session_frames_span_odd_numbered_opens_to_next_boundary(spark):
    frames_df = session_frames(create_clicks_df(spark, parse_events("O1 O2 O3 C4 O5")))
    assert_rows_equal(
        frames_df.select("num", "sessionId", "startTime", "endTime"),
        [
            (1, "1", START, time_at(seconds=20)),
            (3, "3", time_at(seconds=40), time_at(seconds=60)),
            (5, "5", time_at(seconds=80), None),
        ],
    )


def test_null_users_and_timestamps_under_each_policy(spark):
    clicks_df = create_clicks_df(
        spark,
        parse_events("O1 P2 C3", user=None)
        + parse_events("O4 P5 C6")
        + [make_event("ann", "C7", None)],
    )
    assert_rows_equal(attribute_by_interval(clicks_df), [])
    assert_rows_equal(
        attribute_by_sequence(clicks_df).select("userId", "sessionId"),
        [(None, "1"), ("ann", "4")],
    )


def test_null_campaign_is_not_forward_filled_from_earlier_session(spark):
    later_events = [
        make_event("ann", "O3", time_at(hours=1), campaign_id=None),
        make_event("ann", "P4", time_at(hours=2)),
    ]
    attributions_df = attribute_by_sequence(
        create_clicks_df(spark, parse_events("O1 P2") + later_events)
    )
    assert_rows_equal(
        attributions_df.select("purchaseId", "campaignId"),
        [("P2", "campaign O1"), ("P4", None)],
    )


def test_lossless_attribution_parses_plain_json_and_keeps_simultaneous_events(spark):
    plain_json_event = ("ann", "3", START, "purchase", '{"purchase_id": "P3"}', START)
    attributions_df = attribute_without_losses(
        create_events_df(spark, parse_events("O1=P2=P2") + [plain_json_event])
    )
    assert_rows_equal(
        attributions_df.select("purchaseId", "sessionId"), [("P2", "1"), ("P3", "1")]
    )


def test_projection_fans_out_duplicate_keys_and_drops_unmatched_rows(spark):
    attributions_df = attribute_by_interval(
        create_clicks_df(spark, parse_events("O1 P2 P3 C4 O5 P2 C6 O7 C8"))
    )
    ledger_df = create_ledger_df(spark, P2=10.0, P9=99.0).union(
        create_ledger_df(spark, P2=None)
    )
    projection_df = purchase_projection(ledger_df, attributions_df)
    assert projection_df.columns == PROJECTION_SCHEMA.names
    assert_rows_equal(
        projection_df.select("purchaseId", "billingCost", "sessionId"),
        product(["P2"], [10.0, None], "15"),
    )


def test_paginated_and_full_transaction_lists_are_sorted_newest_first(spark):
    clicks_df = create_clicks_df(
        spark, parse_events("O1 P2 P3 O4 P5") + parse_events("O1 C2", user="bo")
    )
    pages_df = build_transaction_pages(clicks_df, page_size=2)
    assert_rows_equal(
        pages_df.select("page", "transactions.purchaseId"),
        [(0, ["P5", "P3"]), (1, ["P2"])],
    )
    transactions_df = user_transactions(clicks_df)
    assert_rows_equal(
        transactions_df.select("userId", "transactions.purchaseId"),
        [("ann", ["P5", "P3", "P2"]), ("bo", [])],
    )
    assert_rows_equal(
        flatten_transactions(pages_df), flatten_transactions(transactions_df)
    )


def test_transaction_list_exceeding_page_size_is_complete_and_ordered(spark):
    purchases_df = spark.range(25_000).select(
        lit("guest").alias("userId"),
        lit("e").alias("eventId"),
        timestamp_seconds("id").alias("eventTime"),
        lit("purchase").alias("eventType"),
        format_string('{{"purchase_id": %d}}', "id").alias("attributes"),
    )
    purchase_ids_df = user_transactions(prepare_clicks(purchases_df)).select(
        "transactions.purchaseId"
    )
    assert_rows_equal(purchase_ids_df, [([str(i) for i in reversed(range(25_000))],)])


def test_rejects_unknown_policy():
    with pytest.raises(ValueError, match="interval, sequence"):
        resolve_attribution_policy("latest")


def test_lossless_attribution_scales_beyond_configured_shuffle_partitions(spark):
    events_df = spark.range(700_000).select(
        (col("id") % 9_973).alias("userId"),
        col("id").alias("eventId"),
        timestamp_seconds("id").alias("eventTime"),
        lit("purchase").alias("eventType"),
        lit('{{"purchase_id": "p"}}').alias("attributes"),
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", "1"):
        rows_per_partition = dict(
            collect_rows(
                attribute_without_losses(events_df)
                .groupBy(spark_partition_id())
                .count()
            )
        )
    assert (
        sum(rows_per_partition.values()) == 700_000
        and max(rows_per_partition.values()) <= 500_000
    )


def test_deduplicates_only_exact_duplicate_events(spark, slicing):
    payloads = [
        '{"purchase_id": "p"}',
        '{{"purchase_id": "p"}}',
        '{{"purchase_id": "p", "coupon": 1}}',
    ]
    purchases = [
        (user, None, START, "purchase", payload)
        for user in ("ann", None)
        for payload in payloads
    ]
    purchase_deliveries = [
        (*purchase, time_at(hours=hours))
        for hours in range(3)
        for purchase in purchases
    ]
    session_events = [
        make_event("ann", label, time_at(minutes=minute))
        for minute, label in enumerate(["O1", "O2", "C3"], start=-3)
    ]
    attributions_df = attribute_without_losses(
        create_events_df(
            spark, session_events + purchase_deliveries + session_events[-1:]
        )
    )
    assert_rows_equal(
        attributions_df.select("userId", "sessionId"), [("ann", "1"), (None, None)] * 3
    )


def test_hot_key_deduplication_keeps_task_size_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 5_000)
    event_id = col("id") % 40_000
    boundary_type = when(event_id % 2 == 0, "app_open").otherwise("app_close")
    events_df = spark.range(45_000).select(
        lit("guest").alias("userId"),
        event_id.alias("eventId"),
        timestamp_seconds(event_id).alias("eventTime"),
        when(event_id % 100 == 1, "purchase")
        .otherwise(boundary_type)
        .alias("eventType"),
        lit('{{"purchase_id": "p"}}').alias("attributes"),
    )
    # Write and reload the events so that Spark cannot constant-fold the literal user ID.
    events_df = write_and_reload(events_df, str(tmp_path / "events"))
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "1"),
        session_setting(spark, hot_keys.HOT_KEY_ROWS_CONF, "1000"),
        recorded_stages(spark) as stages,
    ):
        attributions_df = attribute_without_losses(events_df).select("sessionId")
        assert_rows_equal(
            attributions_df,
            [(str(session_id),) for session_id in range(0, 40_000, 100)],
        )
    assert 0 < max(stage.rows_received / stage.tasks for stage in stages) <= 10_000
