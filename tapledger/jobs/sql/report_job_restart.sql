WITH early_events AS (FROM clickstream WHERE receivedAt < TIMESTAMPTZ '2025-04-14 00:00:00+00'),
early_purchases AS (FROM purchases WHERE receivedAt < TIMESTAMPTZ '2025-04-14 00:00:00+00')
SELECT 'first' AS runId, *
FROM (WITH clickstream AS (FROM early_events), purchases AS (FROM early_purchases) FROM ${marketing_reports})
UNION ALL
SELECT 'second', * FROM ${marketing_reports}
