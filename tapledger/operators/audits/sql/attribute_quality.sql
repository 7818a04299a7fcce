WITH texts AS (
    SELECT receivedAt, eventType, attributes AS sent, trim(attributes, ' ')[2:-2] AS fixed,
           CASE WHEN json_valid(fixed) AND regexp_matches(fixed, '^\s*\{') THEN fixed END AS doc
    FROM clickstream
    WHERE eventType IN ('app_open', 'purchase')
), verdicts AS (
    SELECT timezone('UTC', receivedAt)::DATE AS receivedDate, eventType,
           CASE WHEN coalesce(trim(sent, ' '), '') = '' THEN 'absent'
                WHEN json_valid(sent) AND regexp_matches(sent, '^\s*\{') THEN 'single_braces'
                WHEN doc IS NULL THEN 'malformed'
                WHEN eventType = 'purchase' THEN if((doc ->> 'purchase_id') IS NULL, 'missing_id', 'ok')
                WHEN (doc ->> 'campaign_id') IS NULL OR (doc ->> 'channel_id') IS NULL THEN 'missing_id'
                ELSE 'ok'
           END AS verdict
    FROM texts
)
SELECT receivedDate, eventType, verdict, count(*) AS eventCount,
       count(*) / sum(count(*)) OVER (PARTITION BY receivedDate, eventType) AS eventShare
FROM verdicts
GROUP BY receivedDate, eventType, verdict
