WITH members AS (
    SELECT userId, channelId, date_trunc('week', timezone('UTC', eventTime))::DATE AS cohortWeek,
           count(*) OVER (PARTITION BY cohortWeek, channelId) AS cohortUsers
    FROM ${first_opens}
)
SELECT cohortWeek, channelId, ((timezone('UTC', eventTime)::DATE - cohortWeek) // 7)::INTEGER AS weekNo,
       cohortUsers, count(DISTINCT userId) AS activeUsers, activeUsers / cohortUsers AS retention
FROM members JOIN clickstream USING (userId)
WHERE eventType = 'app_open' AND eventTime IS NOT NULL
GROUP BY cohortWeek, channelId, weekNo, cohortUsers
