"""Purchase projection: ledger rows enriched with their attributed session, campaign and channel."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from tapledger.functions.money import to_amount, multiply_amount, sum_amounts
from tapledger.functions.times import utc_date
from tapledger.operators.attribution.interval import attribute_by_interval
from tapledger.operators.attribution.sequence import attribute_by_sequence
from tapledger.plans.joins import many_to_many_join, skew_join
from tapledger.schemas import (
    SESSION_ATTRIBUTION_SCHEMA,
    PURCHASES_SCHEMA,
    conform_to_schema,
)

Policy = Callable[[DataFrame], DataFrame]

POLICIES: dict[str, Policy] = {
    "interval": attribute_by_interval,
    "sequence": attribute_by_sequence,
}


def resolve_attribution_policy(policy: str | Policy) -> Policy:
    """Look up a policy by name, or return a custom clicks-to-attributions callable unchanged."""
    if callable(policy):
        return policy
    if policy not in POLICIES:
        raise ValueError(
            f"unknown attribution policy {policy!r}; choose from {', '.join(POLICIES)}"
        )
    return POLICIES[policy]


def purchase_projection(
    purchases: DataFrame, attributions: DataFrame, *, keep_extra: bool = False
) -> DataFrame:
    """Inner join ledger rows to attributions on ``purchaseId``.

    Duplicate keys on either side fan out, so a purchase reported in two sessions appears in each with its
    full cost. ``keep_extra`` preserves ledger columns that are not in the schema.
    """
    ledger = conform_to_schema(purchases, PURCHASES_SCHEMA, keep_extra=keep_extra)
    return many_to_many_join(
        ledger,
        attributions.select("purchaseId", *SESSION_ATTRIBUTION_SCHEMA.names),
        ["purchaseId"],
    )


def folded_projection(
    purchases: DataFrame, attributions: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Build a pre-aggregated projection that avoids join fan-out, for reports that only count and sum.

    Returns one row per ``purchaseId``, ``isConfirmed``, ``campaignId`` and ``channelId``. Each represents
    ``purchaseRows`` projection rows totalling ``amount``, of which ``sessionRows`` have a session. Both
    sides are aggregated map-side before the join, so the cost of a duplicated id is the sum of its row
    counts rather than their product. ``extra_group_cols`` adds grouping columns: ``purchaseDate`` (the UTC
    billing date) or any attribution column.
    """
    date_cols = (
        [utc_date("purchaseTime").alias("purchaseDate")]
        if "purchaseDate" in extra_group_cols
        else []
    )
    ledger = (
        conform_to_schema(purchases, PURCHASES_SCHEMA)
        .groupBy("purchaseId", "isConfirmed", *date_cols)
        .agg(count("*").alias("copies"), sum_amounts(to_amount()).alias("amount"))
    )
    attribution_cols = [name for name in extra_group_cols if name != "purchaseDate"]
    attribution_counts = attributions.groupBy(
        "purchaseId", "campaignId", "channelId", *attribution_cols
    ).agg(count("*").alias("credits"), count("sessionId").alias("sessions"))
    weighted_metrics = {
        "purchaseRows": col("copies") * col("credits"),
        "sessionRows": col("copies") * col("sessions"),
        "amount": multiply_amount("amount", col("credits")),
    }
    # Rows per id are bounded by the campaign and channel combinations, unless also grouped by user or session.
    joined = (
        skew_join(attribution_counts, ledger, "purchaseId", sized_by=attributions)
        if attribution_cols
        else attribution_counts.join(ledger, "purchaseId")
    )
    return joined.withColumns(weighted_metrics).drop("copies", "credits", "sessions")


def weighted(projection: DataFrame) -> DataFrame:
    """Add the pre-aggregated projection's columns to a row-level projection, so that reports accept both."""
    if "purchaseRows" in projection.columns:
        return projection
    derived_cols = {
        "sessionId": isnotnull("sessionId").cast("bigint").alias("sessionRows"),
        "billingCost": to_amount().alias("amount"),
        "purchaseTime": utc_date("purchaseTime").alias("purchaseDate"),
    }
    available_cols = (
        column
        for source, column in derived_cols.items()
        if source in projection.columns
    )
    return projection.drop("purchaseDate").select(
        "*", lit(1).cast("bigint").alias("purchaseRows"), *available_cols
    )


def confirmed_purchases(projection: DataFrame) -> DataFrame:
    """Keep rows confirmed by billing, treating a null flag as unconfirmed."""
    return projection.filter(col("isConfirmed"))
