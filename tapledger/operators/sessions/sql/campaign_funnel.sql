WITH searches AS (
    SELECT *, min(eventTime) FILTER (eventType = 'search_product') OVER (PARTITION BY userId, num) AS searchTime
    FROM ${session_events}
), views AS (
    SELECT *, min(eventTime) FILTER (eventType = 'view_product_details' AND eventTime >= searchTime)
                  OVER (PARTITION BY userId, num) AS viewTime
    FROM searches
), sessions AS (
    SELECT userId, num, campaignId, channelId, searchTime, viewTime,
           bool_or(eventType = 'purchase' AND eventTime >= viewTime) AS boughtInOrder,
           bool_or(eventType = 'purchase') AS bought
    FROM views
    GROUP BY ALL
)
SELECT campaignId, channelId, count(*) AS sessionCount, count(searchTime) AS searched,
       count(viewTime) AS viewed, count(*) FILTER (boughtInOrder) AS purchased,
       count(*) FILTER (bought) AS converted, converted / sessionCount AS conversionRate
FROM sessions
GROUP BY campaignId, channelId
