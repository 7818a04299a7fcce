"""Corrected ledger queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.attribution.projection import folded_projection
from tapledger.operators.attribution.queries import attribute_by_interval
from tapledger.operators.ledger import versions
from tapledger.operators.reports import campaigns
from tapledger.plans.lineage import new_scratch_dir
from tapledger.sources.parquet import write_and_reload
from tapledger.sources.tables import read_purchase_updates, read_purchases


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each purchase with its validity interval, for auditing past reports."""
    history = versions.purchase_history(
        read_purchases(spark, data_dir), read_purchase_updates(spark, data_dir)
    )
    return write_and_reload(history, new_scratch_dir(spark, "purchase-history"))


def restated_campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaign revenue and ranks before and after the ledger is deduplicated and corrected."""
    attributions = attribute_by_interval(spark, data_dir)
    raw_purchases = read_purchases(spark, data_dir)
    latest_versions = versions.get_latest_versions(
        versions.union_versions(raw_purchases, read_purchase_updates(spark, data_dir))
    )
    return campaigns.restated_campaign_revenue(
        before=folded_projection(raw_purchases, attributions),
        after=folded_projection(
            versions.get_current_purchases(latest_versions), attributions
        ),
    )
