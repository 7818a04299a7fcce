WITH objects AS MATERIALIZED (
    FROM ${repair_attributes} WHERE json_valid(attributes) AND regexp_matches(attributes, '^\s*\{')
)
SELECT eventType, member.key AS attributeKey, count(*) AS eventCount,
       count(*) FILTER (member.type = 'NULL') AS nullCount,
       min(receivedAt) AS firstReceived, max(receivedAt) AS lastReceived,
       CASE eventType WHEN 'app_open' THEN attributeKey IN ('campaign_id', 'channel_id')
                      WHEN 'purchase' THEN attributeKey = 'purchase_id'
                      ELSE false
       END AS isUsed
FROM objects, json_each(attributes) member
GROUP BY eventType, attributeKey
