WITH bursts AS (
    SELECT *, count(*) OVER (
               PARTITION BY userId ORDER BY epoch_us(eventTime) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
           ) AS burst
    FROM (SELECT DISTINCT userId, eventId, eventTime, eventType, attributes FROM clickstream)
    WHERE userId IS NOT NULL AND eventTime IS NOT NULL
)
SELECT userId, max(burst) AS peakBurst, first(eventTime ORDER BY burst DESC, eventTime) AS peakTime,
       count(*) AS eventCount, count(*) FILTER (eventType = 'purchase') AS purchaseEvents
FROM bursts
GROUP BY userId
HAVING peakBurst >= 30
