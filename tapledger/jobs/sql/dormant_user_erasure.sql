WITH dormant AS (
    SELECT userId FROM clickstream WHERE userId IS NOT NULL
    GROUP BY userId HAVING epoch_us(max(receivedAt)) < epoch_us(TIMESTAMP '2025-04-14')
), clicks AS (
    SELECT purchaseId, coalesce(userId IN (FROM dormant), false) AS erased FROM ${prepare_clicks}
), erased_orders AS (
    SELECT purchaseId FROM clicks GROUP BY purchaseId HAVING bool_and(erased)
), projection AS (
    SELECT *, userId IN (FROM dormant) AS archived FROM purchases JOIN ${attribute_by_interval} USING (purchaseId)
)
SELECT campaignId, channelId, count(*) FILTER (archived) AS archivedRows,
       coalesce(sum(${exact_cost}) FILTER (archived AND isConfirmed), 0)::DOUBLE AS archivedRevenue,
       count(*) FILTER (NOT archived) AS remainingRows,
       coalesce(sum(${exact_cost}) FILTER (NOT archived AND isConfirmed), 0)::DOUBLE AS remainingRevenue,
       (SELECT count(*) FROM clicks WHERE NOT erased) AS eventsLeft,
       (SELECT count(*) FROM purchases ANTI JOIN erased_orders USING (purchaseId)) AS ledgerRowsLeft
FROM projection
GROUP BY campaignId, channelId
