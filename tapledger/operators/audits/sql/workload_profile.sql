WITH known AS (
    SELECT *, count(*) OVER (PARTITION BY userId) AS userEvents FROM ${prepare_clicks} WHERE userId IS NOT NULL
)
SELECT count(*) AS eventCount, count(DISTINCT userId) AS userCount,
       count(*) FILTER (eventType = 'app_open') AS openCount,
       count(DISTINCT userId) FILTER (eventType = 'purchase') AS buyerCount,
       count(DISTINCT purchaseId) AS orderCount,
       openCount / nullif(userCount, 0) AS opensPerUser,
       count(*) FILTER (eventType IN ('search_product', 'view_product_details', 'purchase'))
           / nullif(openCount, 0) AS actionsPerOpen,
       buyerCount / nullif(userCount, 0) AS buyerShare,
       max(userEvents) / nullif(eventCount, 0) AS heaviestUserShare
FROM known
