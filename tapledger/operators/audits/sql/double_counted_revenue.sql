WITH reported AS (
    SELECT campaignId, coalesce(sum(${exact_cost}) FILTER (isConfirmed), 0) AS amount
    FROM ${purchase_projection}
    GROUP BY campaignId
), earliest AS (
    FROM ${attribute_by_interval}
    QUALIFY row_number() OVER (PARTITION BY purchaseId ORDER BY eventTime, campaignId) = 1
), once AS (
    SELECT campaignId, sum(${exact_cost}) AS amount
    FROM ${starting_rows} JOIN earliest USING (purchaseId)
    WHERE isConfirmed
    GROUP BY campaignId
)
SELECT reported.campaignId, reported.amount::DOUBLE AS reportedRevenue,
       coalesce(once.amount, 0)::DOUBLE AS onceRevenue,
       (reported.amount - coalesce(once.amount, 0))::DOUBLE AS excessRevenue
FROM reported LEFT JOIN once ON once.campaignId IS NOT DISTINCT FROM reported.campaignId
