SELECT userId, eventTime, campaignId, channelId, purchaseId,
       row_number() OVER history AS step,
       lag(channelId) OVER history AS previousChannel,
       lead(channelId) OVER history AS nextChannel,
       lead(purchaseId) OVER history AS nextPurchase,
       1 + count(purchaseId) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS journeyNo
FROM (SELECT DISTINCT * FROM ${prepare_clicks})
WHERE userId IS NOT NULL AND eventTime IS NOT NULL AND (channelId IS NOT NULL OR purchaseId IS NOT NULL)
WINDOW history AS (
    PARTITION BY userId ORDER BY eventTime, channelId IS NULL, eventId, campaignId, channelId, purchaseId
)
