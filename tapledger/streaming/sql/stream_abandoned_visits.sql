WITH timely AS ${timely_events}
SELECT userId, min(eventTime) AS startTime, max(eventTime) AS endTime, count(*) AS eventCount,
       count(*) FILTER (eventType = 'view_product_details') AS viewCount
FROM (WITH clickstream AS (FROM timely) FROM ${visit_events})
GROUP BY userId, visit
HAVING viewCount > 0 AND count(*) FILTER (eventType = 'purchase') = 0
