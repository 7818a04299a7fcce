-- Every campaign and channel of the relation "projection".
SELECT campaignId, channelId, count(sessionId) AS uniqSessionCount,
       row_number() OVER (PARTITION BY campaignId ORDER BY uniqSessionCount DESC, channelId)::INTEGER
           AS channelRate
FROM projection
GROUP BY campaignId, channelId
