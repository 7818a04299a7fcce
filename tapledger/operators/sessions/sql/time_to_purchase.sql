WITH waits AS (
    SELECT channelId, floor((epoch_us(min(eventTime)) - epoch_us(startTime)) / 1e6)::BIGINT AS wait
    FROM ${session_events}
    WHERE eventType = 'purchase'
    GROUP BY userId, num, channelId, startTime
)
SELECT channelId, count(*) AS sessionCount, avg(wait) AS meanSeconds,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS medianSeconds,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90Seconds
FROM waits
GROUP BY channelId
