WITH pairs AS (
    SELECT eventType AS fromType, lead(eventType) OVER history AS toType,
           (epoch_us(lead(eventTime) OVER history) - epoch_us(eventTime)) / 1e6 AS gap
    FROM (SELECT DISTINCT userId, eventId, eventTime, eventType FROM clickstream)
    WHERE userId IS NOT NULL AND eventTime IS NOT NULL AND eventType IS NOT NULL
    WINDOW history AS (PARTITION BY userId ORDER BY eventTime, eventId, eventType)
)
SELECT fromType, toType, count(*) AS transitionCount,
       count(*) / sum(count(*)) OVER (PARTITION BY fromType) AS transitionShare, avg(gap) AS meanGapSeconds
FROM pairs
WHERE toType IS NOT NULL
GROUP BY fromType, toType
