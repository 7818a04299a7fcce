SELECT ['campaign_channel', 'campaign', 'channel', 'total'][grouping(campaignId, channelId) + 1] AS grain,
       campaignId, channelId, count(*) AS purchaseRows, count(DISTINCT purchaseId) AS orderCount,
       count(*) FILTER (isConfirmed) / count(*) AS confirmedShare,
       coalesce(sum(${exact_cost}) FILTER (isConfirmed), 0)::DOUBLE AS revenue
FROM ${purchase_projection}
GROUP BY CUBE (campaignId, channelId)
HAVING count(*) > 0
