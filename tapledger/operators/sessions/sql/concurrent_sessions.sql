WITH sessions AS (
    FROM ${session_frames} WHERE userId IS NOT NULL AND startTime IS NOT NULL AND endTime IS NOT NULL
), instants AS (
    SELECT instant, count(*) FILTER (startTime = instant) AS started, count(*) AS active
    FROM (SELECT DISTINCT startTime AS instant FROM sessions)
    JOIN sessions ON instant BETWEEN startTime AND endTime
    GROUP BY instant
)
SELECT to_timestamp(floor(epoch(instant) / 3600) * 3600) AS hourStart, sum(started)::BIGINT AS startedCount,
       max(active) AS peakActive, first(instant ORDER BY active DESC, instant) AS peakTime
FROM instants
GROUP BY hourStart
