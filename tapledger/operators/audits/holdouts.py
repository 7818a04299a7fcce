"""Data quality checks for campaign holdout tests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count_if,
    isnull,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from tapledger.functions.attributes import filter_by_id_presence
from tapledger.functions.filters import not_null
from tapledger.functions.money import to_revenue_or_zero, sum_amounts
from tapledger.functions.times import to_micros, micros_between
from tapledger.operators.attribution.projection import confirmed_purchases, weighted
from tapledger.plans.joins import skew_join
from tapledger.plans.lineage import materialize
from tapledger.plans.stacking import SOURCE_COLUMN, union_with_source
from tapledger.schemas import CAMPAIGN_HOLDOUT_SCHEMA, conform_to_schema

HOLDOUT_DURATION = timedelta(hours=672)

_MEMBER_COLUMNS = ("campaignId", "userId", "withheld")


def holdout_audit(
    enrolments: DataFrame, clicks: DataFrame, projection: DataFrame
) -> DataFrame:
    """Report invalid enrolments, holdout leakage and pre-test imbalance for each campaign under test.

    A *member* is a user whose complete enrolments in a campaign all specify the same group. Their test window
    lasts ``HOLDOUT_DURATION`` from their first enrolment (end exclusive). Their prior value is their confirmed
    revenue, under any campaign, in the preceding window of the same length, so ``projection`` must keep the
    attributions' ``userId`` and ``eventTime``. ``priorImbalance`` is the standardized mean difference in prior
    value between targeted and withheld members; it is null if either group has fewer than two members or the
    pooled variance is zero.
    """
    conformed = conform_to_schema(enrolments, CAMPAIGN_HOLDOUT_SCHEMA)
    is_complete = not_null(*CAMPAIGN_HOLDOUT_SCHEMA.names)
    consistent_assignment = when(
        bool_and("withheld") == bool_or("withheld"), bool_or("withheld")
    )
    users = materialize(
        conformed.filter(is_complete)
        .groupBy("campaignId", "userId")
        .agg(
            consistent_assignment.alias("withheld"), F.min("assignedAt").alias("start")
        )
    )

    def get_prior_value(withheld: bool) -> Column:
        return when(col("withheld") == withheld, col("priorValue"))

    pooled_stddev = sqrt(
        (var_samp(get_prior_value(False)) + var_samp(get_prior_value(True))) / 2
    )
    return (
        union_with_source(
            incomplete=conformed.filter(~is_complete).select("campaignId"),
            conflicted=users.filter(isnull("withheld")).select("campaignId"),
            member=_compute_member_outcomes(
                users.filter(not_null("withheld")), clicks, projection
            ),
        )
        .groupBy("campaignId")
        .agg(
            count_if(col(SOURCE_COLUMN) == "incomplete").alias("incompleteRows"),
            count_if(col(SOURCE_COLUMN) == "conflicted").alias("conflictedUsers"),
            count_if(col(SOURCE_COLUMN) == "member").alias("memberCount"),
            count_if("leaked").alias("leakedUsers"),
            try_divide(
                avg(get_prior_value(False)) - avg(get_prior_value(True)), pooled_stddev
            ).alias("priorImbalance"),
        )
    )


def _compute_member_outcomes(
    members: DataFrame, clicks: DataFrame, projection: DataFrame
) -> DataFrame:
    """Compute each member's ``priorValue`` and ``leaked`` flag (withheld, but opened the campaign during the test)."""
    offset = micros_between("start", "eventTime")
    duration = to_micros(HOLDOUT_DURATION)
    opens = filter_by_id_presence(clicks, "campaignId").select(
        "userId", "eventTime", col("campaignId").alias("opened")
    )
    sales = confirmed_purchases(weighted(projection)).select(
        "userId", "eventTime", "amount"
    )
    holdout_opens = skew_join(
        opens, members.filter("withheld"), "userId", sized_by=clicks
    )
    return (
        union_with_source(
            members=members,
            leaks=holdout_opens.filter(
                (col("opened") == col("campaignId"))
                & (offset >= 0)
                & (offset < duration)
            ),
            sales=skew_join(sales, members, "userId", sized_by=clicks).filter(
                (offset >= -duration) & (offset < 0)
            ),
        )
        .groupBy(*_MEMBER_COLUMNS)
        .agg(
            bool_or(col(SOURCE_COLUMN) == "leaks").alias("leaked"),
            to_revenue_or_zero(sum_amounts()).alias("priorValue"),
        )
    )
