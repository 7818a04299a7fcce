SELECT userId, num::INTEGER AS num, eventId AS sessionId, campaignId, channelId,
       eventTime AS startTime, nextTime AS endTime
FROM ${session_boundaries}
WHERE eventType = 'app_open' AND num % 2 = 1
