"""Tests for the marketing reports, using small synthetic projections."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from tapledger.operators.attribution import queries as attribution
from tapledger.operators.attribution.projection import folded_projection
from tapledger.operators.reports import campaigns, channels
from tapledger.operators.reports.statements import (
    TOP_CAMPAIGNS_SQL,
    job_stages,
    run_sql,
    top_campaigns_sql,
    top_channels_sql,
)
from tapledger.schemas import SESSION_ATTRIBUTION_SCHEMA, PROJECTION_SCHEMA
from tests.compare import assert_rows_equal, collect_rows
from tests.stories import START, create_events_df, create_ledger_df, parse_events, table

parametrize_campaign_reports = pytest.mark.parametrize(
    "report", [campaigns.top_campaigns, top_campaigns_sql]
)
parametrize_channel_reports = pytest.mark.parametrize(
    "report", [channels.top_channels, top_channels_sql]
)


def make_purchase_row(
    campaign, cost=1.0, *, channel="email", session="s", confirmed=True
) -> tuple:
    return "p", START, cost, confirmed, session, campaign, channel


def create_projection_df(spark, *purchase_rows):
    return table(spark, PROJECTION_SCHEMA, list(purchase_rows))


@parametrize_campaign_reports
def test_top_campaigns_keeps_ties_at_rank_cutoff(spark, report):
    costs = [20, 20, 18, 17, 16, 15, 14, 13, 12, 11, 11, 11, 10]
    projection_df = create_projection_df(
        spark,
        *(make_purchase_row(f"c{i}", float(cost)) for i, cost in enumerate(costs)),
    )
    assert sorted(
        rank for rank, in collect_rows(report(projection_df).select("rate"))
    ) == [1, 1, *range(3, 10), 10, 10, 10]
    assert_rows_equal(report(projection_df, 1).select("campaignId"), [("c0",), ("c1",)])


@parametrize_campaign_reports
def test_revenue_is_exact_sum_of_confirmed_finite_costs(spark, report):
    projection_df = create_projection_df(
        spark,
        *(
            make_purchase_row("split", cost)
            for cost in (0.1, 0.2, None, float("nan"), float("-inf"))
        ),
        make_purchase_row(None, 0.3),
        make_purchase_row("refund", -0.0000005),
        make_purchase_row("unpriced", None),
        make_purchase_row("pending", 9.0, confirmed=None),
        make_purchase_row("declined", 9.0, confirmed=False),
    )
    assert set(
        collect_rows(report(projection_df).select("campaignId", "revenue", "rate"))
    ) == {
        ("split", 0.3, 1),
        (None, 0.3, 1),
        ("refund", -0.000001, 3),
        ("unpriced", None, 4),
    }


@parametrize_channel_reports
def test_top_channels_counts_rows_with_session_and_breaks_ties_by_smallest_id(
    spark, report
):
    projection_df = create_projection_df(
        spark,
        *(
            make_purchase_row("tied", channel=channel)
            for channel in (None, "push", "email", "Video")
        ),
        *(
            make_purchase_row("pending", channel=channel, confirmed=False)
            for channel in (None, None, "email")
        ),
        *(make_purchase_row(None, channel="email", session=None) for _ in range(2)),
        make_purchase_row(None, channel="push"),
    )
    assert_rows_equal(
        report(projection_df).select("campaignId", "channelId", "channelRate"),
        [("tied", "Video", 1), ("pending", None, 1), (None, "push", 1)],
    )


def test_ranking_by_distinct_sessions_can_change_top_channel(spark):
    same_session_rows = [make_purchase_row("c", channel="push")] * 3
    projection_df = create_projection_df(
        spark,
        *same_session_rows,
        make_purchase_row("c", session="s1"),
        make_purchase_row("c", session="s2"),
    )
    assert_rows_equal(
        channels.top_channels_by_sessions(projection_df), [("c", "email", 2, True)]
    )


def test_reports_match_on_plain_and_folded_projections(spark, messy_data):
    plain_df = attribution.purchase_projection(spark, messy_data)
    folded_df = attribution.folded_projection(spark, messy_data, "purchaseDate")
    for report in (
        campaigns.daily_campaign_revenue,
        channels.campaign_channel_totals,
        channels.channel_engagement,
    ):
        assert_rows_equal(report(plain_df), report(folded_df))


def test_many_to_many_purchase_id_is_aggregated_without_join_explosion(spark):
    duplicates_df = spark.range(200_000).withColumn("purchaseId", lit("p"))
    ledger_df = duplicates_df.withColumns(
        {"purchaseTime": lit(START), "billingCost": lit(0.5), "isConfirmed": lit(True)}
    )
    attributions_df = duplicates_df.withColumns(
        {name: lit("c") for name in SESSION_ATTRIBUTION_SCHEMA.names}
    )
    projection_df = folded_projection(ledger_df, attributions_df)
    assert_rows_equal(
        campaigns.top_campaigns(projection_df), [("c", 0.5 * 200_000**2, 1)]
    )
    assert_rows_equal(top_channels_sql(projection_df), [(1, "c", "c")])
    stages = job_stages(
        create_events_df(spark, []), ledger_df, policy=lambda _: attributions_df
    )
    assert_rows_equal(
        run_sql(TOP_CAMPAIGNS_SQL, stages, max_rate=10), [(1, "c", 0.5 * 200_000**2)]
    )


@parametrize_campaign_reports
def test_revenue_includes_costs_outside_decimal_range(spark, report):
    costs = {
        "vast": [1e40],
        "a cent more": [1e40, 0.01],
        "refunded": [1e300, 0.3, -1e300],
        "plain": [0.1, 0.2],
    }
    projection_df = create_projection_df(
        spark,
        *(
            make_purchase_row(campaign, cost)
            for campaign in costs
            for cost in costs[campaign]
        ),
    )
    assert_rows_equal(
        report(projection_df).select("campaignId", "revenue", "rate"),
        [
            ("a cent more", 1e40, 1),
            ("vast", 1e40, 2),
            ("refunded", 0.3, 3),
            ("plain", 0.3, 3),
        ],
    )


def test_run_sql_exposes_all_stages_and_preserves_statement_syntax(spark):
    stages = job_stages(
        create_events_df(spark, parse_events("O1 P2 P3 C4")),
        create_ledger_df(spark, P2=5.0, P8=1.0, P9=1.0),
    )
    statement = """
        WITH sizes AS (
            SELECT count(*) AS n FROM Source UNION ALL SELECT count(*) FROM Sessions
            UNION ALL SELECT count(*) FROM Purchases UNION ALL SELECT count(*) FROM ProjectedPurchases
        )
        SELECT n * :factor, '{n}' FROM sizes ORDER BY n DESC;
    """
    assert collect_rows(run_sql(statement, stages, factor=10)) == [
        (size, "{n}") for size in (40, 30, 20, 10)
    ]


def test_concurrent_sql_statements_use_isolated_relations(spark):
    def get_top_campaign_id(campaign_id: str) -> str:
        return (
            top_campaigns_sql(
                create_projection_df(spark, make_purchase_row(campaign_id))
            )
            .first()
            .campaignId
        )

    campaign_ids = [f"c{i}" for i in range(4)]
    with ThreadPoolExecutor(len(campaign_ids)) as pool:
        assert list(pool.map(get_top_campaign_id, campaign_ids)) == campaign_ids
    assert spark.sql("SHOW VIEWS").isEmpty()


def test_sql_statement_keeps_input_cached(spark):
    projection_df = create_projection_df(spark, make_purchase_row("c")).cache()
    top_channels_sql(projection_df).collect()
    assert projection_df.storageLevel.useMemory
    projection_df.unpersist()
