SELECT userId, eventTime, campaignId, channelId
FROM ${prepare_clicks}
WHERE eventType = 'app_open' AND userId IS NOT NULL AND eventTime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY eventTime, eventId, campaignId, channelId) = 1
