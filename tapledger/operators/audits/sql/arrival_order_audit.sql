WITH arrivals AS (
    SELECT receivedAt, epoch_us(receivedAt) - epoch_us(eventTime) AS delay,
           EXISTS (
               FROM clickstream other
               WHERE other.userId = own.userId
                 AND other.receivedAt < own.receivedAt AND other.eventTime > own.eventTime
           ) AS overtaken
    FROM clickstream own
)
SELECT timezone('UTC', receivedAt)::DATE AS receivedDate, count(*) AS eventCount,
       count(*) FILTER (delay IS NULL) AS untimedCount, count(*) FILTER (delay > 86400e6) AS lateCount,
       count(*) FILTER (delay < 0) AS aheadCount, floor(max(delay) / 1e6)::BIGINT AS maxDelaySeconds,
       count(*) FILTER (overtaken) AS outOfOrderCount
FROM arrivals
GROUP BY receivedDate
