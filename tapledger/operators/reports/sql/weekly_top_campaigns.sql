WITH weeks AS (
    SELECT date_trunc('week', timezone('UTC', purchaseTime))::DATE AS weekStart, campaignId,
           sum(${exact_cost}) AS amount,
           rank() OVER (PARTITION BY weekStart ORDER BY amount DESC NULLS LAST)::INTEGER AS rate
    FROM ${confirmed_purchases}
    WHERE purchaseTime IS NOT NULL
    GROUP BY weekStart, campaignId
)
SELECT w.weekStart, w.campaignId, w.amount::DOUBLE AS revenue, w.rate, earlier.rate AS previousRate
FROM weeks w
LEFT JOIN weeks earlier
    ON earlier.weekStart = w.weekStart - 7 AND earlier.campaignId IS NOT DISTINCT FROM w.campaignId
WHERE w.rate <= 10
