WITH orders AS (
    SELECT timezone('UTC', purchaseTime)::DATE AS purchaseDate, coalesce(${exact_cost}, 0) AS amount,
           purchaseId IN (SELECT purchaseId FROM ${attribute_by_interval} WHERE campaignId IS NOT NULL) AS byInterval,
           purchaseId IN (SELECT purchaseId FROM ${attribute_by_sequence} WHERE campaignId IS NOT NULL) AS bySequence
    FROM ${starting_rows}
    WHERE isConfirmed
)
SELECT purchaseDate, count(*) AS orderCount, sum(amount)::DOUBLE AS revenue,
       sum(if(byInterval, amount, 0))::DOUBLE AS intervalRevenue,
       sum(if(bySequence, amount, 0))::DOUBLE AS sequenceRevenue
FROM orders
GROUP BY purchaseDate
