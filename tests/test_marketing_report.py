"""End-to-end tests for the marketing report job, from CSV input to CSV output, on a small synthetic dataset."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tapledger import build_projection, run_marketing_report
from tapledger.__main__ import main
from tapledger.schemas import MissingColumnError
from tapledger.sources.csv_feeds import CLICKSTREAM_FEED, PURCHASES_FEED
from tests.compare import assert_rows_equal
from tests.files import snapshot, write_csv_files
from tests.stories import time_at


def session(
    user: str, hour: int, campaign: str, channel: str, *purchase_ids: str
) -> list[str]:
    open_attributes = (
        f'"{{{{""campaign_id"": ""{campaign}"", ""channel_id"": ""{channel}""}}}}"'
    )
    purchases = [
        f'purchase,"{{{{""purchase_id"": ""{purchase_id}""}}}}"'
        for purchase_id in purchase_ids
    ]
    events = enumerate(
        [f"app_open,{open_attributes}", "search_product,", *purchases, "app_close,"]
    )
    return [
        f"{user},{user}.{hour}.{minute},2025-03-03 {hour}:{minute:02}:00,{event_fields}"
        for minute, event_fields in events
    ]


@pytest.fixture
def paths(tmp_path: Path) -> dict[str, str]:
    events = [
        *session("ann", 0, "tents", "search", "o1"),
        *session("bo", 0, "tents", "email", "o2"),
        *session("bo", 1, " tea", "video"),
        *session("cy", 1, " tea", "push ", "o4", "o5"),
        "cy,cy.9,yesterday,app_open,",
    ]
    ledger_lines = [
        "o1,2025-03-03 0:02:05,80.25,TRUE",
        "o2,,120,TRUE",
        "o3,,999,TRUE",
        "o4,,70,TRUE",
        "o5,,500,FALSE",
    ]
    header = CLICKSTREAM_FEED.header
    return {
        "clickstream_path": write_csv_files(
            tmp_path / "clicks", a=[header, *events[::2]], b=[header, *events[1::2]]
        ),
        "purchases_path": write_csv_files(
            tmp_path / "ledger", a=[PURCHASES_FEED.header, *ledger_lines]
        )
        + "/a.csv",
        "campaigns_path": str(tmp_path / "campaigns"),
        "channels_path": str(tmp_path / "channels"),
        "load_path": str(tmp_path / "loaded"),
    }


def read_output_lines(output_dir: str) -> set[str]:
    return {
        line
        for path in Path(output_dir).glob("part-*")
        for line in path.read_text().splitlines()
    }


@pytest.mark.parametrize("policy", ["interval", "sequence"])
def test_projection_joins_sessions_spanning_files(spark, paths, policy):
    assert_rows_equal(
        build_projection(
            spark, paths["clickstream_path"], paths["purchases_path"], policy
        ),
        [
            ("o1", time_at(seconds=125), 80.25, True, "ann.0.0", "tents", "search"),
            ("o2", None, 120.0, True, "bo.0.0", "tents", "email"),
            ("o4", None, 70.0, True, "cy.1.0", " tea", "push "),
            ("o5", None, 500.0, False, "cy.1.0", " tea", "push "),
        ],
    )


def test_cli_writes_both_reports_and_rejected_records(spark, paths, monkeypatch):
    monkeypatch.setattr("tapledger.__main__.build_session", lambda: spark)
    write_csv_files(Path(paths["campaigns_path"]), **{"part-old": ["stale"]})
    options = [
        "clickstream-path",
        "purchases-path",
        "output-top-campaign-path",
        "output-top-channel-path",
        "load-path",
    ]
    main([f"--{option}={path}" for option, path in zip(options, paths.values())])
    assert read_output_lines(paths["campaigns_path"]) == {
        "campaignId,revenue,rate",
        "tents,200.25,1",
        " tea,70.0,2",
    }
    assert read_output_lines(paths["channels_path"]) == {
        "channelId,campaignId,channelRate",
        "email,tents,1",
        "push , tea,1",
    }
    rejected_df = spark.read.parquet(
        paths["load_path"] + "/clickstream/outcome=rejected"
    )
    assert_rows_equal(rejected_df.select("rejection.badValue"), [("yesterday",)])


def test_sql_form_puts_rank_column_first(spark, paths):
    run_marketing_report(
        spark, **paths, policy="sequence", form="sql", max_rate=1, same_header=True
    )
    assert read_output_lines(paths["campaigns_path"]) == {
        "rate,campaignId,revenue",
        "1,tents,200.25",
    }
    assert read_output_lines(paths["channels_path"]) == {
        "channelRate,channelId,campaignId",
        "1,email,tents",
        "1,push , tea",
    }


@pytest.mark.parametrize("form", ["dataframe", "sql"])
def test_handles_extreme_costs_and_skewed_purchase_id(spark, paths, tmp_path, form):
    open_line, _, purchase_line, close_line = session("di", 2, "flood", "push", "o6")
    write_csv_files(
        tmp_path / "clicks",
        c=[CLICKSTREAM_FEED.header, open_line, *[purchase_line] * 200_000, close_line],
    )
    ledger_lines = [
        PURCHASES_FEED.header,
        "zz,,1E40,FALSE",
        "o1,,1E40,TRUE",
        *["o6,,0.5,TRUE"] * 200_000,
    ]
    write_csv_files(tmp_path / "ledger", a=ledger_lines)
    campaigns_df = run_marketing_report(spark, **paths, form=form).campaigns.select(
        "campaignId", "revenue"
    )
    assert_rows_equal(campaigns_df, [("tents", 1e40), ("flood", 0.5 * 200_000**2)])


def test_preserves_extra_ledger_columns_in_header_order(spark, paths, tmp_path):
    header = f"shop.name,{PURCHASES_FEED.header},outcome"
    ledger_dir = write_csv_files(
        tmp_path / "wide",
        a=[header, '" n,1",o2,,1,true,,x'],
        b=[PURCHASES_FEED.header, "o4,,2,true"],
    )
    projection_df = build_projection(
        spark, paths["clickstream_path"], ledger_dir, keep_extra=True
    )
    assert (
        ",".join(projection_df.columns) == f"{header}_,sessionId,campaignId,channelId"
    )
    assert_rows_equal(
        projection_df.select("`shop.name`", "billingCost", "outcome_"),
        [(" n,1", 1.0, None), (None, 2.0, None)],
    )


def test_invalid_arguments_fail_before_any_write(spark, paths, tmp_path):
    existing_dir = write_csv_files(tmp_path / "taken", a=["purchaseId,billingCost"])
    before = snapshot(tmp_path)
    for error, overrides in [
        (AnalysisException, {"purchases_path": str(tmp_path / "absent")}),
        (MissingColumnError, {"purchases_path": existing_dir}),
        (ValueError, {"save_mode": "upsert"}),
        (ValueError, {"quoting": "none"}),
        (ValueError, {"policy": "latest"}),
        (ValueError, {"form": "excel"}),
        (ValueError, {"channels_path": paths["campaigns_path"] + "/"}),
        (ValueError, {"channels_path": str(tmp_path / "ledger")}),
        (ValueError, {"load_path": paths["campaigns_path"] + "/loaded"}),
        (FileExistsError, {"channels_path": existing_dir, "save_mode": "error"}),
    ]:
        with pytest.raises(error):
            run_marketing_report(spark, **{**paths, **overrides})
        assert snapshot(tmp_path) == before
