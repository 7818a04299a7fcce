SELECT eventId, count(*) AS deliveryCount,
       count(DISTINCT (userId, eventTime, eventType, attributes)) AS eventCount,
       count(DISTINCT (userId, eventTime, attributes)) FILTER (eventType = 'app_open') AS openCount,
       min(eventTime) AS firstTime, max(eventTime) AS lastTime
FROM clickstream
WHERE eventId IS NOT NULL
GROUP BY eventId
HAVING eventCount > 1
