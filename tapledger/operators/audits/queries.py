"""Audit queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.attribution.interval import attribute_by_interval
from tapledger.operators.attribution.queries import folded_projection
from tapledger.operators.attribution.sequence import attribute_by_sequence
from tapledger.operators.audits import (
    attributes,
    delivery,
    holdouts,
    reconciliation,
    traffic,
)
from tapledger.operators.events.queries import prepare_clicks
from tapledger.operators.sessions.queries import session_boundaries
from tapledger.sources.tables import (
    read_campaign_holdout,
    read_clickstream,
    read_purchases,
)


def session_boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose opens and closes do not alternate, and the sessions missed as a result."""
    return delivery.session_boundary_audit(session_boundaries(spark, data_dir))


def arrival_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily metrics on late and out-of-order events."""
    return delivery.arrival_order_audit(read_clickstream(spark, data_dir))


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids shared by different events, which make session ids ambiguous."""
    return delivery.event_id_conflicts(read_clickstream(spark, data_dir))


def attribute_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing ids on opens and purchases by day and cause, to help detect faulty app releases."""
    return attributes.attribute_quality(read_clickstream(spark, data_dir))


def attribute_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attribute keys of each event type, including unused keys."""
    return attributes.attribute_key_profile(read_clickstream(spark, data_dir))


def purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each purchase id appears in the projection once, several times or never, and why."""
    clicks = prepare_clicks(spark, data_dir)
    purchases = read_purchases(spark, data_dir)
    return reconciliation.purchase_reconciliation(
        clicks, purchases, attribute_by_interval(clicks)
    )


def double_counted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each campaign's reported revenue comes from double-counted purchases."""
    attributions = attribute_by_interval(prepare_clicks(spark, data_dir))
    return reconciliation.double_counted_revenue(
        read_purchases(spark, data_dir), attributions
    )


def policy_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that the interval and sequence policies attribute differently."""
    clicks = prepare_clicks(spark, data_dir)
    return reconciliation.policy_disagreements(
        attribute_by_interval(clicks), attribute_by_sequence(clicks)
    )


def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the daily confirmed revenue each policy attributes to a campaign."""
    clicks = prepare_clicks(spark, data_dir)
    purchases = read_purchases(spark, data_dir)
    return reconciliation.attribution_coverage(
        purchases, attribute_by_interval(clicks), attribute_by_sequence(clicks)
    )


def workload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user, session, action, buyer and skew metrics for cluster sizing."""
    return traffic.workload_profile(prepare_clicks(spark, data_dir))


def automated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bots: accounts that send 30 or more events within a minute."""
    return traffic.automated_users(read_clickstream(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with a large share of all events (heavy hitters) without exact per-user counts."""
    return traffic.approx_heavy_users(read_clickstream(spark, data_dir))


def campaign_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a campaign's opens far exceed its trailing two-week baseline."""
    return traffic.campaign_traffic_anomalies(prepare_clicks(spark, data_dir))


def holdout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting assignments, holdout leakage and group imbalance for each holdout test."""
    projection = folded_projection(spark, data_dir, "userId", "eventTime")
    return holdouts.holdout_audit(
        read_campaign_holdout(spark, data_dir),
        prepare_clicks(spark, data_dir),
        projection,
    )
