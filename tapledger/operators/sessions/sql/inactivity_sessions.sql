WITH visits AS (
    SELECT userId, min(eventTime) AS startTime, max(eventTime) AS endTime, count(*) AS eventCount,
           count(*) FILTER (eventType = 'app_open') AS openCount,
           count(*) FILTER (eventType = 'purchase') AS purchaseCount,
           first({'campaignId': campaignId, 'channelId': channelId}
                 ORDER BY eventTime, eventId, campaignId, channelId) FILTER (eventType = 'app_open') AS opening
    FROM ${visit_events}
    GROUP BY userId, visit
)
SELECT * EXCLUDE (opening), opening.campaignId, opening.channelId FROM visits
