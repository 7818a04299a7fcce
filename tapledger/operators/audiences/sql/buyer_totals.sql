SELECT userId, max(eventTime) AS lastPurchase, count(DISTINCT purchaseId) AS orderCount,
       coalesce(sum(${exact_cost}), 0) AS amount
FROM purchases JOIN ${attribute_by_interval} USING (purchaseId)
WHERE isConfirmed
GROUP BY userId
