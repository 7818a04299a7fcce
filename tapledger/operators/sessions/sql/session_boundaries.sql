SELECT userId, eventId, eventTime, eventType, campaignId, channelId,
       row_number() OVER history AS num,
       lead(eventTime) OVER history AS nextTime,
       lead(eventType) OVER history AS nextType
FROM ${prepare_clicks}
WHERE eventType IN ('app_open', 'app_close')
WINDOW history AS (
    PARTITION BY userId ORDER BY eventTime NULLS FIRST, eventId, eventType, campaignId, channelId
)
