WITH by_interval AS (FROM ${attribute_by_interval} WHERE purchaseId IS NOT NULL),
paired AS (
    SELECT coalesce(i.userId, s.userId) AS userId, coalesce(i.eventTime, s.eventTime) AS eventTime,
           coalesce(i.purchaseId, s.purchaseId) AS purchaseId,
           i.purchaseId IS NOT NULL AS inInterval, s.purchaseId IS NOT NULL AS inSequence,
           (i.sessionId, i.campaignId, i.channelId) IS DISTINCT FROM (s.sessionId, s.campaignId, s.channelId)
               AS differs,
           s.sessionId AS sequenceSessionId, s.campaignId AS sequenceCampaignId
    FROM by_interval i
    FULL JOIN ${attribute_by_sequence} s
        ON s.userId IS NOT DISTINCT FROM i.userId AND s.eventTime = i.eventTime AND s.purchaseId = i.purchaseId
)
SELECT userId, eventTime, purchaseId,
       CASE WHEN NOT bool_or(inInterval) THEN 'sequence_only'
            WHEN NOT bool_or(inSequence) THEN 'interval_only'
            WHEN bool_or(differs) THEN 'other_session'
            WHEN count(*) > 1 THEN 'repeated'
       END AS disagreement,
       count(*) FILTER (inInterval) AS intervalRows, sequenceSessionId, sequenceCampaignId
FROM paired
GROUP BY userId, eventTime, purchaseId, sequenceSessionId, sequenceCampaignId
HAVING disagreement IS NOT NULL
