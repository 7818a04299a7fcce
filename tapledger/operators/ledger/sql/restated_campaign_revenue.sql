WITH corrected AS ${ledger_upsert},
was AS (WITH projection AS ${purchase_projection} FROM ${ranked_campaigns}),
now AS (
    WITH projection AS (FROM corrected JOIN ${attribute_by_interval} USING (purchaseId))
    FROM ${ranked_campaigns}
)
SELECT coalesce(was.campaignId, now.campaignId) AS campaignId,
       was.amount::DOUBLE AS revenueBefore, was.rate AS rateBefore,
       now.amount::DOUBLE AS revenueAfter, now.rate AS rateAfter,
       (coalesce(now.amount, 0) - coalesce(was.amount, 0))::DOUBLE AS revenueChange
FROM was FULL JOIN now ON now.campaignId IS NOT DISTINCT FROM was.campaignId
