WITH entries AS (
    SELECT campaignId, channelId, spendDate AS reportDate, cost AS billingCost, false AS isSale
    FROM (SELECT DISTINCT ON (spendId) * FROM campaign_spend)
    UNION ALL
    SELECT campaignId, channelId, make_timestamp(epoch_us(purchaseTime))::DATE, billingCost, true
    FROM ${purchase_projection}
    WHERE isConfirmed
)
SELECT campaignId, channelId, reportDate, count(*) FILTER (isSale) AS purchaseRows,
       coalesce(sum(${exact_cost}) FILTER (NOT isSale), 0)::DOUBLE AS spend,
       coalesce(sum(${exact_cost}) FILTER (isSale), 0)::DOUBLE AS revenue,
       CASE WHEN spend > 0 THEN revenue / spend END AS returnOnSpend
FROM entries
GROUP BY campaignId, channelId, reportDate
