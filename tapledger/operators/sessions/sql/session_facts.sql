SELECT userId, num, sessionId, campaignId, channelId, startTime, endTime, durationSeconds,
       count(*) FILTER (eventType = 'search_product') AS searchCount,
       count(*) FILTER (eventType = 'view_product_details') AS viewCount,
       count(*) FILTER (eventType = 'purchase') AS purchaseCount
FROM ${session_events}
GROUP BY ALL
