WITH clicks AS (SELECT *, row_number() OVER () AS rowNo FROM ${prepare_clicks}),
touches AS (FROM clicks WHERE campaignId IS NOT NULL)
SELECT p.userId, p.eventTime, p.purchaseId, t.eventId AS sessionId, t.campaignId, t.channelId,
       t.eventTime AS touchTime
FROM clicks p
LEFT JOIN touches t
    ON t.userId = p.userId AND t.eventTime BETWEEN p.eventTime - INTERVAL 168 HOURS AND p.eventTime
WHERE p.purchaseId IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.rowNo ORDER BY t.eventTime DESC, t.eventId, t.campaignId, t.channelId
) = 1
