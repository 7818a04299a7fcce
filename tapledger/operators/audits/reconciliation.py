"""Reconciliation checks for purchases that are dropped, duplicated or attributed differently by the two policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, struct, when

from tapledger.functions.attributes import filter_by_id_presence
from tapledger.functions.filters import not_null
from tapledger.functions.money import (
    to_amount,
    confirmed_amount,
    revenue_difference,
    to_revenue_or_zero,
    sum_amounts,
)
from tapledger.functions.ordering import first_per_group, nulls_last
from tapledger.functions.times import seconds_between, utc_date
from tapledger.operators.attribution.projection import folded_projection
from tapledger.operators.ledger.versions import starting_rows
from tapledger.plans.stacking import SOURCE_COLUMN, union_with_source
from tapledger.schemas import SESSION_ATTRIBUTION_SCHEMA


def _count_source_rows(source: str) -> Column:
    return count_if(col(SOURCE_COLUMN) == source)


def purchase_reconciliation(
    clicks: DataFrame, purchases: DataFrame, attributions: DataFrame
) -> DataFrame:
    """Count each purchase id's rows in the ledger, clicks and attributions, and classify the outcome.

    ``lagSeconds`` is the time from the purchase's first event to its first billing, and may be negative.
    """
    outcome = (
        when(col("ledgerRows") == 0, "no_ledger_row")
        .when(col("purchaseEvents") == 0, "no_event")
        .when(col("attributions") == 0, "no_session")
        .when(greatest("ledgerRows", "attributions") > 1, "multiplied")
        .otherwise("ok")
    )
    return (
        union_with_source(
            ledger=purchases.filter(not_null("purchaseId")).select(
                "purchaseId", "purchaseTime"
            ),
            clicks=filter_by_id_presence(clicks, "purchaseId").select(
                "purchaseId", "eventTime"
            ),
            attributions=attributions.filter(not_null("purchaseId")).select(
                "purchaseId"
            ),
        )
        .groupBy("purchaseId")
        .agg(
            _count_source_rows("ledger").alias("ledgerRows"),
            _count_source_rows("clicks").alias("purchaseEvents"),
            _count_source_rows("attributions").alias("attributions"),
            seconds_between(F.min("eventTime"), F.min("purchaseTime")).alias(
                "lagSeconds"
            ),
        )
        .withColumn("outcome", outcome)
        .select(
            "purchaseId",
            "ledgerRows",
            "purchaseEvents",
            "attributions",
            "outcome",
            "lagSeconds",
        )
    )


def double_counted_revenue(purchases: DataFrame, attributions: DataFrame) -> DataFrame:
    """Compare each campaign's reported revenue with its revenue after deduplicating by purchase id.

    Deduplication keeps the cost of each id's last received ledger row and its earliest attribution.
    """
    reported = folded_projection(purchases, attributions).select(
        "campaignId", when(col("isConfirmed"), col("amount")).alias("reported")
    )
    earliest_attributions = first_per_group(
        attributions, ["purchaseId"], nulls_last("eventTime", "campaignId")
    )
    deduplicated = starting_rows(purchases).join(earliest_attributions, "purchaseId")
    return (
        union_with_source(
            reported=reported,
            once=deduplicated.select("campaignId", confirmed_amount().alias("once")),
        )
        .groupBy("campaignId")
        .agg(
            to_revenue_or_zero(sum_amounts("reported")).alias("reportedRevenue"),
            to_revenue_or_zero(sum_amounts("once")).alias("onceRevenue"),
            revenue_difference(sum_amounts("reported"), sum_amounts("once")).alias(
                "excessRevenue"
            ),
        )
    )


def policy_disagreements(
    interval_attributions: DataFrame, sequence_attributions: DataFrame
) -> DataFrame:
    """Return purchase events that the two policies do not both attribute exactly once to the same session."""
    attribution = struct(*SESSION_ATTRIBUTION_SCHEMA.names)
    disagreement = (
        when(_count_source_rows("interval") == 0, "sequence_only")
        .when(_count_source_rows("sequence") == 0, "interval_only")
        .when(F.min(attribution) != F.max(attribution), "other_session")
        .when(_count_source_rows("interval") > 1, "repeated")
    )
    is_sequence_row = col(SOURCE_COLUMN) == "sequence"
    return (
        union_with_source(
            interval=interval_attributions, sequence=sequence_attributions
        )
        .filter(not_null("purchaseId"))
        .groupBy("userId", "eventTime", "purchaseId")
        .agg(
            disagreement.alias("disagreement"),
            _count_source_rows("interval").alias("intervalRows"),
            F.max(when(is_sequence_row, col("sessionId"))).alias("sequenceSessionId"),
            F.max(when(is_sequence_row, col("campaignId"))).alias("sequenceCampaignId"),
        )
        .filter(not_null("disagreement"))
    )


def attribution_coverage(
    purchases: DataFrame,
    interval_attributions: DataFrame,
    sequence_attributions: DataFrame,
) -> DataFrame:
    """Compute confirmed revenue per UTC billing date and how much of it each policy attributes to a campaign.

    Orders are deduplicated to their last received ledger row. Unattributed revenue is what the campaign report
    omits or groups under the null campaign. Orders without a timestamp form one row with a null date.
    """
    ledger = starting_rows(purchases).filter(col("isConfirmed"))
    orders = (
        union_with_source(
            ledger=ledger.select(
                "purchaseId", "purchaseTime", to_amount().alias("amount")
            ),
            interval=interval_attributions.filter(not_null("campaignId")).select(
                "purchaseId"
            ),
            sequence=sequence_attributions.filter(not_null("campaignId")).select(
                "purchaseId"
            ),
        )
        .groupBy("purchaseId")
        .agg(
            utc_date(F.max("purchaseTime")).alias("purchaseDate"),
            sum_amounts().alias("amount"),
            *(
                (_count_source_rows(source) > 0).alias(source)
                for source in ("ledger", "interval", "sequence")
            ),
        )
    )
    return (
        orders.filter(col("ledger"))
        .groupBy("purchaseDate")
        .agg(
            count("*").alias("orderCount"),
            to_revenue_or_zero(sum_amounts("amount")).alias("revenue"),
            to_revenue_or_zero(sum_amounts(when(col("interval"), col("amount")))).alias(
                "intervalRevenue"
            ),
            to_revenue_or_zero(sum_amounts(when(col("sequence"), col("amount")))).alias(
                "sequenceRevenue"
            ),
        )
    )
