"""Tests for physical plan structure and the storage location of intermediate results."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tapledger.operators.attribution import queries as attribution
from tapledger.operators.audiences import queries as audiences
from tapledger.operators.journeys import queries as journeys
from tapledger.operators.reports import queries as reports
from tapledger.operators.sessions import queries as sessions
from tapledger.plans.hot_keys import HOT_KEY_ROWS_CONF
from tapledger.plans.lineage import (
    CHECKPOINT_DIR_CONF,
    materialize,
    get_shared_dir,
    new_scratch_dir,
)
from tests.settings import session_setting


@pytest.fixture
def plan_of(spark, small_data, monkeypatch, capsys):
    """Return a function that captures a query's plan, with checkpointing disabled so the plan is not truncated."""
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)

    def explain(query, mode: str = "simple") -> str:
        query(spark, small_data).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        reports.top_campaigns,
        reports.top_channels_sql,
        sessions.campaign_funnel,
        attribution.user_transactions,
        journeys.multi_touch_attribution,
        audiences.campaign_audience_overlap,
    ],
)
def test_plan_has_no_python_udfs_or_keyless_joins(plan_of, query):
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        sessions.session_frames,
        attribution.attribute_by_sequence,
        attribution.transaction_pages,
        journeys.last_touch_attribution,
        journeys.purchase_journeys,
    ],
)
def test_plan_without_hot_keys_scans_parses_and_shuffles_once(plan_of, query):
    plan = plan_of(query)
    assert [
        plan.count(operation) for operation in ("FileScan", "from_json", "Exchange")
    ] == [1, 1, 1]


def test_top_campaigns_prunes_scans_and_applies_rank_limit_before_shuffle(plan_of):
    plan = plan_of(reports.top_campaigns, "formatted")
    assert re.search(r"PushedFilters: .*In\(eventType", plan) and re.search(
        r"PushedFilters: .*isConfirmed", plan
    )
    assert not re.search("ReadSchema: .*(receivedAt|purchaseTime)", plan)
    assert re.search(r"rank\(\w+#\d+, \w+#\d+\), 10, Partial", plan)


def test_hot_key_rows_and_summaries_reuse_exchange(spark, small_data, capsys):
    with session_setting(spark, HOT_KEY_ROWS_CONF, "100"):
        frames_df = sessions.session_frames(spark, small_data)
    frames_df.collect()
    frames_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_checkpoint_and_scratch_dirs_use_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_CONF, str(tmp_path))
    assert materialize(session.range(5)).count() == 5
    assert list(tmp_path.glob("*/rdd-*/part-*"))
    assert Path(new_scratch_dir(session, "trial").removeprefix("file:")).is_relative_to(
        tmp_path
    )


def test_checkpointed_df_can_be_joined_with_its_source(spark):
    source_df = spark.range(3).selectExpr("id + 1 AS number")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert (
            source_df.join(
                materialize(source_df.groupBy("number").count()), "number"
            ).count()
            == 3
        )


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
