SELECT p.userId, p.eventTime, p.purchaseId, f.sessionId, f.campaignId, f.channelId
FROM ${prepare_clicks} p
JOIN ${session_frames} f ON f.userId = p.userId AND p.eventTime BETWEEN f.startTime AND f.endTime
WHERE p.eventType = 'purchase' AND f.sessionId IS NOT NULL
