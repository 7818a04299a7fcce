-- Walks each user's rows of the relation "walked" with an explicit stack of sessions, top first.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT userId, eventTime, eventType, purchaseId,
           {'sessionId': eventId, 'campaignId': campaignId, 'channelId': channelId} AS own,
           row_number() OVER (
               PARTITION BY userId ORDER BY eventTime, eventId, eventType, campaignId, channelId, purchaseId
           ) AS step
    FROM walked
    WHERE eventType <> 'purchase' OR purchaseId IS NOT NULL
), walk AS (
    SELECT userId, step, eventTime, purchaseId, [{'credit': own, 'paid': eventType = 'purchase'}] AS stack
    FROM steps
    WHERE step = 1
    UNION ALL
    SELECT s.userId, s.step, s.eventTime, s.purchaseId,
           CASE WHEN s.eventType = 'app_open' OR len(stack) = 0
                    THEN list_prepend({'credit': s.own, 'paid': s.eventType = 'purchase'}, stack)
                WHEN s.eventType = 'purchase' THEN [{'credit': stack[1].credit, 'paid': true}]
                WHEN stack[1].paid THEN stack
                ELSE stack[2:]
           END
    FROM walk w
    JOIN steps s ON s.userId IS NOT DISTINCT FROM w.userId AND s.step = w.step + 1
)
SELECT userId, eventTime, purchaseId, unnest(stack[1].credit) FROM walk WHERE purchaseId IS NOT NULL
