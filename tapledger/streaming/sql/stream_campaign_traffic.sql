WITH timely AS ${timely_events},
windows AS (
    WITH clickstream AS (FROM timely)
    SELECT campaignId, floor(epoch(eventTime) / 1800) * 1800 - unnest([0, 1800]) AS since
    FROM ${prepare_clicks}
    WHERE eventType = 'app_open'
)
SELECT to_timestamp(since) AS windowStart, to_timestamp(since + 3600) AS windowEnd, campaignId,
       count(*) AS openCount
FROM windows
GROUP BY ALL
