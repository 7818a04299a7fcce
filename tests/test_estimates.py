"""Tests comparing sketches, sampling, bootstrapping and Markov attribution with exact brute-force results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tapledger import prepare_clicks
from tapledger.jobs.sampling import count_sample_rows_per_user, write_user_sample
from tapledger.operators.attribution.queries import attribute_by_interval
from tapledger.operators.audiences import queries as audiences
from tapledger.operators.audiences.overlap import audience_overlap
from tapledger.operators.audits.traffic import (
    approx_heavy_users,
    campaign_traffic_anomalies,
)
from tapledger.operators.journeys import queries as journeys
from tapledger.operators.journeys.markov import markov_channel_attribution
from tapledger.operators.journeys.paths import journey_steps
from tapledger.operators.reports.queries import top_campaigns_stability
from tapledger.operators.sessions.queries import approx_session_length_quantiles
from tapledger.sources.tables import read_clickstream, read_purchases
from tests.compare import assert_rows_equal, run_reference_query, collect_rows
from tests.stories import time_at, make_event, create_events_df, parse_events, table


@pytest.fixture(params=["messy_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, expected: int) -> bool:
    return abs(estimate - expected) <= max(1, 0.03 * expected)


def test_approx_reach_is_close_to_exact_distinct_count(spark, data_dir):
    users_by_group = defaultdict(list)
    for click in run_reference_query("prepare_clicks", data_dir):
        if click["eventType"] == "app_open" and click["userId"] is not None:
            for group in (
                ("campaign", click["campaignId"]),
                ("channel", click["channelId"]),
                ("total", None),
            ):
                users_by_group[group].append(click["userId"])
    estimates = collect_rows(audiences.approx_campaign_reach(spark, data_dir))
    assert len(estimates) == len(users_by_group)
    for grain, group, opens, reach in estimates:
        assert opens == len(users_by_group[grain, group]) and is_within_tolerance(
            reach, len(set(users_by_group[grain, group]))
        )


def test_approx_rolling_active_users_is_close_to_exact_distinct_count(spark, data_dir):
    users_by_day = defaultdict(list)
    for user, event_time in collect_rows(
        read_clickstream(spark, data_dir).select("userId", "eventTime").dropna()
    ):
        users_by_day[event_time.astimezone(UTC).date()].append(user)
    estimates = collect_rows(audiences.approx_rolling_active_users(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (day, len(users)) for day, users in users_by_day.items()
    }
    for day, _, *counts in estimates:
        for window_days, estimate in zip((1, 7, 28), counts):
            assert is_within_tolerance(
                estimate,
                len(
                    {
                        user
                        for lag in range(window_days)
                        for user in users_by_day[day - timedelta(lag)]
                    }
                ),
            )


def test_session_length_quantiles_are_within_rank_error(spark, data_dir):
    durations_by_campaign = defaultdict(list)
    for session in run_reference_query("complete_sessions", data_dir):
        durations_by_campaign[session["campaignId"]].append(session["durationSeconds"])
    estimates = collect_rows(approx_session_length_quantiles(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (campaign, len(durations))
        for campaign, durations in durations_by_campaign.items()
    }
    for campaign, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(sorted(durations_by_campaign[campaign]), 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= count / 1000 + 1
            )


def test_finds_heavy_users_when_cardinality_far_exceeds_sketch_capacity(spark):
    event_counts = {
        "guest": 100_000,
        "": 3_000,
        "on the limit": 600,
        "under half": 299,
        None: 50_000,
    }
    events_df = spark.range(300_000 - 103_899).select(
        col("id").cast("string").alias("userId")
    )
    for user, count in event_counts.items():
        events_df = events_df.union(spark.range(count).select(lit(user).cast("string")))
    heavy_users = collect_rows(approx_heavy_users(events_df.repartition(4)))
    assert {user for user, _, _ in heavy_users} == {"guest", "", "on the limit"}
    assert all(
        abs(estimate - event_counts[user]) <= 75 and total == 300_000
        for user, estimate, total in heavy_users
    )
    assert approx_heavy_users(events_df.limit(0)).isEmpty()


def test_user_sample_preserves_full_histories_and_attribution(
    spark, medium_data, tmp_path
):
    events_df = read_clickstream(spark, medium_data)
    purchases_df = read_purchases(spark, medium_data)
    sample_counts = collect_rows(
        count_sample_rows_per_user(
            write_user_sample(events_df, purchases_df, str(tmp_path / "tenth"))
        )
    )
    clicks = run_reference_query("prepare_clicks", medium_data)
    event_counts = Counter(
        click["userId"] for click in clicks if click["userId"] is not None
    )
    ledger_counts = Counter(
        purchase_id
        for purchase_id, in collect_rows(purchases_df.select("purchaseId").dropna())
    )
    assert abs(len(sample_counts) - len(event_counts) / 10) <= math.sqrt(
        len(event_counts)
    )
    for user, event_count, ledger_count in sample_counts:
        purchase_ids = {
            click["purchaseId"] for click in clicks if click["userId"] == user
        }
        assert (event_count, ledger_count) == (
            event_counts[user],
            sum(ledger_counts[purchase_id] for purchase_id in purchase_ids),
        )

    sampled_users = {user for user, _, _ in sample_counts}
    expected = [
        row
        for row in run_reference_query("attribute_by_interval", medium_data)
        if row["userId"] in sampled_users
    ]
    assert_rows_equal(attribute_by_interval(spark, str(tmp_path / "tenth")), expected)

    def sample_user_ids(dir_name: str, **options: float) -> set[str]:
        sample = write_user_sample(
            events_df.dropDuplicates(["userId"]),
            purchases_df,
            str(tmp_path / dir_name),
            **options,
        )
        return {user for user, in collect_rows(sample.events.select("userId"))}

    assert sampled_users < sample_user_ids(
        "fifth", share=0.2
    ) and sampled_users != sample_user_ids("reseeded", seed=1)


def to_micros(cost: float | None) -> int:
    if cost is None or not math.isfinite(cost):
        return 0
    return int(Decimal(repr(cost)).scaleb(6).to_integral_value(ROUND_HALF_UP))


def test_bootstrap_matches_analytic_standard_error_and_simulation(spark, data_dir):
    micros_by_campaign = defaultdict(Counter)
    for row in run_reference_query("confirmed_purchases", data_dir):
        micros_by_campaign[row["campaignId"]][row["purchaseId"]] += to_micros(
            row["billingCost"]
        )
    purchase_ids = sorted(
        {
            purchase_id
            for by_purchase in micros_by_campaign.values()
            for purchase_id in by_purchase
        }
    )
    costs = np.array(
        [
            [by_purchase[purchase_id] for purchase_id in purchase_ids]
            for by_purchase in micros_by_campaign.values()
        ]
    )
    revenues = (
        np.random.default_rng(0).poisson(size=(2000, len(purchase_ids))) @ costs.T
    )
    expected_top_ten_rates = (
        revenues >= np.sort(revenues)[:, [-min(10, len(micros_by_campaign))]]
    ).mean(axis=0)

    estimates = collect_rows(top_campaigns_stability(spark, data_dir))
    assert len(estimates) == len(micros_by_campaign)
    for campaign, revenue, standard_error, top_ten_rate in estimates:
        campaign_index = list(micros_by_campaign).index(campaign)
        assert revenue == pytest.approx(costs[campaign_index].sum() / 1e6, abs=1e-9)
        assert standard_error == pytest.approx(
            np.linalg.norm(costs[campaign_index]) / 1e6, rel=0.25
        )
        assert top_ten_rate == pytest.approx(
            expected_top_ten_rates[campaign_index], abs=0.12
        )
    assert set(collect_rows(top_campaigns_stability(spark, data_dir))) == set(estimates)


def compute_conversion_probability(
    transitions: Counter, removed_state: tuple | None = None
) -> float:
    """Return the conversion probability by iterating the Markov chain until the remaining mass is negligible."""
    outgoing_counts = Counter()
    for (source, _), count in transitions.items():
        outgoing_counts[source] += count
    state_probs = Counter({"start": 1.0})
    conversion_prob = 0.0
    while sum(state_probs.values()) > 1e-13:
        next_probs = Counter()
        for (source, target), count in transitions.items():
            next_probs[target] += (
                state_probs[source]
                * count
                / outgoing_counts[source]
                * (target != removed_state)
            )
        conversion_prob = conversion_prob + next_probs["won"]
        state_probs = next_probs
    return conversion_prob


@pytest.mark.parametrize("data_dir", ["messy_data", "small_data"], indirect=True)
def test_removal_effects_match_removing_each_channel_in_turn(spark, data_dir):
    transitions, touches = Counter(), Counter()
    for journey in run_reference_query("purchase_journeys", data_dir):
        if journey["channels"]:
            absorbing_state = "lost" if journey["purchaseId"] is None else "won"
            transitions.update(
                pairwise(
                    [
                        "start",
                        *((channel,) for channel in journey["channels"]),
                        absorbing_state,
                    ]
                )
            )
            touches.update(journey["channels"])
    effects = {
        channel: 1
        - compute_conversion_probability(transitions, (channel,))
        / compute_conversion_probability(transitions)
        for channel in touches
    }
    assert_rows_equal(
        markov_channel_attribution(journeys.journey_steps(spark, data_dir)),
        [
            (channel, touches[channel], effect, effect / sum(effects.values()))
            for channel, effect in effects.items()
        ],
    )


def test_removal_effects_are_null_without_conversions(spark):
    steps_df = journey_steps(
        prepare_clicks(create_events_df(spark, parse_events("P0 O1")))
    )
    assert_rows_equal(
        markov_channel_attribution(steps_df), [("channel O1", 1, None, None)]
    )


def test_overlap_counts_user_once_per_pair_across_campaign_chunks(spark):
    members = [("guest", f"c{i:03}") for i in range(150)] + [
        ("ann", "c000"),
        ("ann", "c149"),
    ] * 2
    overlap_df = audience_overlap(
        table(spark, "userId string, campaignId string", members)
    )
    assert_rows_equal(
        overlap_df.groupBy("sharedUsers").count(), [(1, 150 * 149 // 2 - 1), (2, 1)]
    )


def test_count_at_anomaly_threshold_is_not_flagged(spark):
    # Seven days with two opens and seven with none give mean 1 and standard deviation 1, so the threshold is 4.
    open_days = {
        campaign: [*range(7), *range(7), *[14] * opens]
        for campaign, opens in {"on": 4, "over": 5}.items()
    }
    rows = [
        make_event("ann", "O1", time_at(days=day), campaign_id=campaign)
        for campaign in open_days
        for day in open_days[campaign]
    ]
    anomalies_df = campaign_traffic_anomalies(
        prepare_clicks(create_events_df(spark, rows))
    )
    assert_rows_equal(anomalies_df, [("over", time_at(days=14).date(), 5, 1.0, 1.0)])
