-- Doubling the braces of valid objects makes the ordinary repair give them back.
WITH distinct_events AS (
    SELECT userId, eventId, eventTime, eventType, min(receivedAt) AS receivedAt,
           CASE WHEN json_valid(attributes) AND regexp_matches(attributes, '^\s*\{')
                THEN '{' || attributes || '}' ELSE attributes END AS attributes
    FROM clickstream
    WHERE eventTime IS NOT NULL
    GROUP BY userId, eventId, eventTime, eventType, clickstream.attributes
)
FROM (
    WITH clickstream AS (FROM distinct_events), walked AS ${attribution_events}
    FROM ${session_stack_walk}
)
