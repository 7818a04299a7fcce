SELECT userId, journeyNo::INTEGER AS journeyNo, max(purchaseId) AS purchaseId, max(eventTime) AS endTime,
       coalesce(list(channelId ORDER BY step) FILTER (channelId IS NOT NULL), []) AS channels
FROM ${journey_steps}
GROUP BY userId, journeyNo
