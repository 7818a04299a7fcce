WITH days AS (
    SELECT campaignId, timezone('UTC', eventTime)::DATE AS eventDate, count(*) AS openCount
    FROM ${prepare_clicks}
    WHERE campaignId IS NOT NULL AND eventTime IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT d.*, sum(b.openCount) AS total, 14 * sum(b.openCount * b.openCount) - total * total AS spread
    FROM days d JOIN days b ON b.campaignId = d.campaignId AND d.eventDate - b.eventDate BETWEEN 1 AND 14
    GROUP BY d.campaignId, d.eventDate, d.openCount
    HAVING count(*) >= 7
)
SELECT campaignId, eventDate, openCount, total / 14 AS baselineMean, sqrt(spread) / 14 AS baselineDeviation
FROM baselines
WHERE 14 * openCount > total AND (14 * openCount - total) * (14 * openCount - total) > 9 * spread
