"""Spark SQL access to the pipeline stages, and SQL versions of both marketing reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tapledger.operators.attribution.projection import (
    Policy,
    resolve_attribution_policy,
    folded_projection,
    purchase_projection,
    weighted,
)
from tapledger.operators.events.prepare import prepare_clicks
from tapledger.operators.reports.campaigns import DEFAULT_MAX_RANK

TOP_CAMPAIGNS_SQL = """
WITH takings AS (
    SELECT campaignId, sum(amount.exact) AS exact, sum(amount.vast) AS vast
    FROM FoldedPurchases
    WHERE isConfirmed
    GROUP BY campaignId
), priced AS (
    SELECT campaignId, exact, coalesce(exact::double + zeroifnull(vast), vast) AS revenue FROM takings
), ranked AS (
    SELECT *, rank() OVER (ORDER BY revenue DESC NULLS LAST, zeroifnull(exact) DESC) AS rate FROM priced
)
SELECT rate, campaignId, revenue FROM ranked WHERE rate <= :max_rate
"""

TOP_CHANNELS_SQL = """
WITH engagement AS (
    SELECT campaignId, channelId, sum(sessionRows) AS purchaseRows FROM FoldedPurchases GROUP BY ALL
)
SELECT 1 AS channelRate,
       min_by(channelId, struct(-purchaseRows, channelId IS NULL, channelId)) AS channelId,
       campaignId
FROM engagement
GROUP BY campaignId
"""


def job_stages(
    events: DataFrame, purchases: DataFrame, policy: str | Policy = "interval"
) -> dict[str, DataFrame]:
    """Return the pipeline stages, keyed by the relation names that analysts use in SQL.

    ``Source`` holds the prepared clicks, ``Sessions`` the attributed purchase events, ``Purchases`` the
    ledger and ``ProjectedPurchases`` the projection. ``FoldedPurchases`` is the pre-aggregated ``folded_projection``,
    which suits queries that only count and sum because it avoids join fan-out on duplicate IDs.
    """
    clicks = prepare_clicks(events)
    attributions = resolve_attribution_policy(policy)(clicks)
    return {
        "Source": clicks,
        "Sessions": attributions,
        "Purchases": purchases,
        "ProjectedPurchases": purchase_projection(purchases, attributions),
        "FoldedPurchases": folded_projection(purchases, attributions),
    }


def build_projection_relations(projection: DataFrame) -> dict[str, DataFrame]:
    """Expose a projection as ``ProjectedPurchases`` and, with the pre-aggregated columns, as ``FoldedPurchases``."""
    return {"ProjectedPurchases": projection, "FoldedPurchases": weighted(projection)}


def run_sql(
    statement: str, relations: Mapping[str, DataFrame], **parameters: object
) -> DataFrame:
    """Run one query over named relations, binding its ``:name`` markers to ``parameters``.

    The names exist only inside this statement, as common table expressions. Nothing is left in the session
    catalog, so concurrent callers cannot see or replace each other's relations.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in relations)
    body = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    spark = next(iter(relations.values())).sparkSession
    # Spark uncaches these plans when it drops their temp views, so wrap each in a no-op filter.
    wrapped = {name: df.filter("true") for name, df in relations.items()}
    return spark.sql(f"WITH {ctes} (\n{body}\n)", args=parameters or None, **wrapped)


def top_campaigns_sql(
    projection: DataFrame, max_rate: int = DEFAULT_MAX_RANK
) -> DataFrame:
    """Run the SQL campaign report on a plain or pre-aggregated projection. ``rate`` is the first column."""
    return run_sql(
        TOP_CAMPAIGNS_SQL, build_projection_relations(projection), max_rate=max_rate
    )


def top_channels_sql(projection: DataFrame) -> DataFrame:
    """Run the SQL channel report on a plain or pre-aggregated projection. ``channelRate`` is the first column."""
    return run_sql(TOP_CHANNELS_SQL, build_projection_relations(projection))
