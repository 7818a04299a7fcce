WITH billed AS (SELECT purchaseId, count(*) AS n, min(purchaseTime) AS since FROM purchases GROUP BY ALL),
reported AS (SELECT purchaseId, count(*) AS n, min(eventTime) AS since FROM ${prepare_clicks} GROUP BY ALL),
credited AS (SELECT purchaseId, count(*) AS n FROM ${attribute_by_interval} GROUP BY ALL)
SELECT purchaseId, coalesce(billed.n, 0) AS ledgerRows, coalesce(reported.n, 0) AS purchaseEvents,
       coalesce(credited.n, 0) AS attributions,
       CASE WHEN ledgerRows = 0 THEN 'no_ledger_row'
            WHEN purchaseEvents = 0 THEN 'no_event'
            WHEN attributions = 0 THEN 'no_session'
            WHEN ledgerRows * attributions > 1 THEN 'multiplied'
            ELSE 'ok'
       END AS outcome,
       floor((epoch_us(billed.since) - epoch_us(reported.since)) / 1e6)::BIGINT AS lagSeconds
FROM billed FULL JOIN reported USING (purchaseId) LEFT JOIN credited USING (purchaseId)
WHERE purchaseId IS NOT NULL
