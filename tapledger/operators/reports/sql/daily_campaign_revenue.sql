WITH days AS (
    SELECT campaignId, timezone('UTC', purchaseTime)::DATE AS purchaseDate, count(*) AS purchaseRows,
           coalesce(sum(${exact_cost}), 0) AS amount
    FROM ${confirmed_purchases}
    WHERE purchaseTime IS NOT NULL
    GROUP BY ALL
)
SELECT d.campaignId, d.purchaseDate, d.purchaseRows, d.amount::DOUBLE AS revenue,
       (sum(e.amount) FILTER (e.purchaseDate > d.purchaseDate - 7))::DOUBLE AS revenue7d,
       sum(e.amount)::DOUBLE AS revenueToDate
FROM days d JOIN days e ON e.campaignId IS NOT DISTINCT FROM d.campaignId AND e.purchaseDate <= d.purchaseDate
GROUP BY ALL
