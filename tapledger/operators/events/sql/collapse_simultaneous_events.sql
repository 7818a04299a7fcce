SELECT *
FROM ${attribution_events}
WHERE eventTime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userId, eventTime ORDER BY eventId, eventType, campaignId, channelId, purchaseId
) = 1
