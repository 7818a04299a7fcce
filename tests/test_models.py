"""Model tests covering held-out accuracy, data leakage and edge-case inputs."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from tapledger import prepare_clicks
from tapledger.models import queries
from tapledger.models.churn import build_churn_examples, predict_churn
from tapledger.models.classifier import predict
from tapledger.models.confirmation import predict_confirmations
from tapledger.models.conversion import build_session_examples
from tapledger.models.forecast import campaign_revenue_forecast
from tapledger.models.lift import campaign_incremental_lift
from tapledger.models.queries import CUTOFF
from tapledger.models.segments import (
    USAGE_COUNTS,
    assign_segments,
    count_user_events,
    build_user_segments,
)
from tapledger.sources.tables import read_clickstream, read_purchases
from tests.compare import assert_rows_equal, run_reference_query, collect_rows
from tests.stories import (
    START,
    time_at,
    make_event,
    create_events_df,
    create_ledger_df,
    parse_events,
    table,
)


def assert_prediction_quality(
    predictions_pdf: pd.DataFrame, label_col: str, *, min_area: float, max_bias: float
) -> None:
    """Check ROC AUC and the gap between the mean predicted probability and the observed positive rate."""
    assert predictions_pdf.probability.between(0, 1).all()
    labeled_pdf = predictions_pdf.dropna(subset=label_col)
    labels = labeled_pdf[label_col].astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    auc = (
        labeled_pdf.probability.rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= min_area
    assert abs(labeled_pdf.probability.mean() - labels.mean()) <= max_bias


def test_conversion_is_predicted_for_every_held_out_session(spark, medium_data):
    predictions_df = queries.session_conversion_model(spark, medium_data)
    test_sessions = [
        row
        for row in run_reference_query("session_facts", medium_data)
        if row["startTime"] >= CUTOFF
    ]
    assert_rows_equal(
        predictions_df.drop("probability"),
        [
            (row["userId"], row["num"], row["purchaseCount"] > 0)
            for row in test_sessions
        ],
    )
    assert_prediction_quality(
        predictions_df.toPandas(), "converted", min_area=0.68, max_bias=0.05
    )


def test_session_features_count_only_strictly_earlier_events(spark):
    examples_df = build_session_examples(
        prepare_clicks(create_events_df(spark, parse_events("O1=P2 C3 O4=P0 P5 C6")))
    )
    assert_rows_equal(
        examples_df.select("num", "hasBought", "logPurchases"),
        [(1, 0.0, 0.0), (3, 1.0, math.log(2))],
    )


def test_confirmation_is_predicted_for_every_held_out_purchase(spark, large_data):
    predictions_df = queries.purchase_confirmation_model(spark, large_data)
    timestamped_rows = (
        row
        for row in run_reference_query("starting_rows", large_data)
        if row["purchaseTime"]
    )
    expected = [
        (row["purchaseId"], row["isConfirmed"])
        for row in timestamped_rows
        if row["purchaseTime"] >= CUTOFF
    ]
    assert_rows_equal(predictions_df.drop("probability"), expected)
    assert_prediction_quality(
        predictions_df.toPandas(), "isConfirmed", min_area=0.6, max_bias=0.05
    )


def test_confirmation_scores_do_not_depend_on_held_out_labels(
    spark, messy_data, tmp_path
):
    clicks_df = prepare_clicks(read_clickstream(spark, messy_data))
    purchases_df = read_purchases(spark, messy_data).dropDuplicates(["purchaseId"])
    masked_df = purchases_df.withColumn(
        "isConfirmed", when(col("purchaseTime") < CUTOFF, col("isConfirmed"))
    )
    baseline_df = predict_confirmations(
        clicks_df, purchases_df, CUTOFF, str(tmp_path / "a")
    ).drop("isConfirmed")
    assert baseline_df.toPandas().probability.between(0, 1).all()
    assert_rows_equal(
        predict_confirmations(clicks_df, masked_df, CUTOFF, str(tmp_path / "b")).drop(
            "isConfirmed"
        ),
        baseline_df,
    )


def test_churn_is_predicted_for_every_recently_active_user(spark, medium_data):
    predictions_df = queries.churn_model(spark, medium_data)
    opens_df = (
        read_clickstream(spark, medium_data)
        .where("eventType = 'app_open'")
        .select("userId", "eventTime")
    )
    day_offsets = [
        (user, (event_time - CUTOFF) / timedelta(days=1))
        for user, event_time in collect_rows(opens_df.dropna())
    ]
    retained_users = {user for user, offset in day_offsets if 0 <= offset < 21}
    assert_rows_equal(
        predictions_df.drop("probability"),
        {
            (user, user not in retained_users)
            for user, offset in day_offsets
            if -28 <= offset < 0
        },
    )
    assert_prediction_quality(
        predictions_df.toPandas(), "churned", min_area=0.78, max_bias=0.12
    )


def test_saved_churn_model_trained_on_pre_cutoff_events_gives_same_scores(
    spark, small_data, tmp_path
):
    events_df = read_clickstream(spark, small_data)
    predict_churn(
        events_df.where(col("eventTime") < CUTOFF), CUTOFF, str(tmp_path / "model")
    )
    rescored_df = predict(
        PipelineModel.load(str(tmp_path / "model")),
        build_churn_examples(events_df, CUTOFF),
        "userId",
        "churned",
    )
    assert_rows_equal(rescored_df, queries.churn_model(spark, small_data))


def test_models_score_in_spark_session_with_observed_metrics(spark, small_data):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert collect_rows(queries.churn_model(spark, small_data)) and collect_rows(
        queries.user_segments(spark, small_data)
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, medium_data, tmp_path
):
    events_df = read_clickstream(spark, medium_data)
    segments_df = build_user_segments(events_df, str(tmp_path / "model"))
    users_pdf = segments_df.toPandas()
    assert users_pdf.userId.is_unique and sorted(users_pdf.segment.unique()) == list(
        range(5)
    )
    features = np.log1p(users_pdf[list(USAGE_COUNTS)].to_numpy())
    labels = users_pdf.segment.to_numpy()
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.25 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert_rows_equal(
        assign_segments(
            KMeansModel.load(str(tmp_path / "model")), count_user_events(events_df)
        ),
        segments_df,
    )


def get_opened_campaigns(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return the campaigns each user opened before the cutoff, and those opened at or after it."""
    before, after = defaultdict(set), defaultdict(set)
    for click in run_reference_query("prepare_clicks", data_dir):
        if None not in (click["userId"], click["eventTime"], click["campaignId"]):
            (before if click["eventTime"] < CUTOFF else after)[click["userId"]].add(
                click["campaignId"]
            )
    return before, after


@pytest.mark.parametrize("data", ["messy_data", "small_data"])
def test_recommends_up_to_five_unopened_campaigns_per_user(spark, request, data):
    data_dir = request.getfixturevalue(data)
    before = get_opened_campaigns(data_dir)[0]
    recommendations = defaultdict(list)
    for user, *recommendation in sorted(
        collect_rows(queries.campaign_recommendations(spark, data_dir))
    ):
        recommendations[user].append(recommendation)
    campaigns = set().union(*before.values())
    assert recommendations.keys() <= before.keys()
    for user, opened_ids in before.items():
        ranks, recommended_ids, scores = (
            [recommendation[field] for recommendation in recommendations[user]]
            for field in range(3)
        )
        assert ranks == list(range(1, min(5, len(campaigns - opened_ids)) + 1))
        assert len(set(recommended_ids) & (campaigns - opened_ids)) == len(
            recommended_ids
        ) and scores == sorted(scores, reverse=True)


def test_recommendation_hit_rate_for_users_opening_new_campaigns(spark, medium_data):
    before, after = get_opened_campaigns(medium_data)
    users_with_new_campaigns = [
        user
        for user in before
        if after[user] & set().union(*before.values()) - before[user]
    ]
    recommendations = collect_rows(
        queries.campaign_recommendations(spark, medium_data).select(
            "userId", "campaignId"
        )
    )
    assert (
        len({user for user, campaign in recommendations if campaign in after[user]})
        >= 0.6 * len(users_with_new_campaigns)
        > 0
    )


def test_forecast_is_unbiased_and_beats_seasonal_naive_baseline(spark, large_data):
    daily_rows = run_reference_query("daily_campaign_revenue", large_data)
    revenue = defaultdict(
        float,
        {
            (row["campaignId"], row["purchaseDate"]): row["revenue"]
            for row in daily_rows
        },
    )
    active_campaigns = {
        campaign
        for campaign, day in revenue
        if campaign is not None and 0 < (CUTOFF.date() - day).days <= 28
    }
    forecast_keys = [
        (campaign, CUTOFF.date() + timedelta(days))
        for campaign in active_campaigns
        for days in range(7)
    ]
    rows = collect_rows(queries.campaign_revenue_forecast(spark, large_data))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, revenue[key]) for key in forecast_keys
    )
    actual, forecast = np.array([row[2:] for row in rows]).T
    last_week = np.array(
        [revenue[campaign, day - timedelta(7)] for campaign, day, _, _ in rows]
    )
    assert forecast.min() >= 0 and forecast.sum() == pytest.approx(
        actual.sum(), rel=0.2
    )
    assert ((forecast - actual) ** 2).sum() < ((last_week - actual) ** 2).sum()


def test_forecast_extrapolates_constant_revenue_and_ignores_future_data(spark):
    rows = [
        ("steady", time_at(days=day).date(), 10.0 if day < 0 else 999.0)
        for day in range(-28, 1)
    ]
    rows += [
        ("refunds", time_at(days=-1).date(), -5.0),
        ("new", START.date(), 5.0),
        ("ended", time_at(days=-29).date(), 5.0),
    ]
    daily_df = table(
        spark, "campaignId string, purchaseDate date, revenue double", rows
    )
    forecast_df = campaign_revenue_forecast(daily_df, START.date(), days=1).drop(
        "forecastDate"
    )
    assert_rows_equal(forecast_df, [("steady", 999.0, 10.0), ("refunds", 0.0, 0.0)])


def test_lift_recovers_known_effect_despite_selection_bias(spark):
    # Synthetic users: regulars have a baseline spend 100 higher and are targeted by "loyalty".
    # Only "coupon" has a treatment effect (+20).
    rng, rows, costs = random.Random(4), [], {}
    for i in range(600):
        user, is_regular = f"u{i}", i % 2 == 0
        campaign = (
            "loyalty"
            if rng.random() < (0.7 if is_regular else 0.05)
            else rng.choice(["coupon", "plain"])
        )
        costs[f"P{i}"] = (
            10.0 + 100 * is_regular + 20 * (campaign == "coupon") + rng.random()
        )
        rows += [
            make_event(user, "O1", START, campaign_id=campaign),
            make_event(user, f"P{i}", time_at(hours=1)),
        ]
        rows += [make_event(user, "O0", time_at(days=-9))] * 5 * is_regular
    lift_df = campaign_incremental_lift(
        prepare_clicks(create_events_df(spark, rows)),
        create_ledger_df(spark, **costs),
        START,
    )
    lift_per_user = dict(collect_rows(lift_df.select("campaignId", "liftPerUser")))
    assert lift_per_user["coupon"] == pytest.approx(20, abs=0.5)
    assert lift_per_user["loyalty"] < 0


@pytest.mark.parametrize("data", ["empty_data", "messy_data"])
@pytest.mark.parametrize(
    "model",
    [
        queries.session_conversion_model,
        queries.user_segments,
        queries.campaign_revenue_forecast,
        queries.campaign_incremental_lift,
    ],
)
def test_models_handle_empty_and_messy_input(spark, request, model, data):
    rows = collect_rows(model(spark, request.getfixturevalue(data)))
    assert bool(rows) == (data == "messy_data")
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
