-- Every campaign of the relation "projection" that has a confirmed row.
SELECT campaignId, count(*) AS purchaseRows, sum(${exact_cost}) AS amount,
       rank() OVER (ORDER BY amount DESC NULLS LAST)::INTEGER AS rate
FROM projection
WHERE isConfirmed
GROUP BY campaignId
