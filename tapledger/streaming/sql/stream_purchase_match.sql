WITH timely AS ${timely_events},
reported AS (WITH clickstream AS (FROM timely) FROM ${prepare_clicks} WHERE purchaseId IS NOT NULL),
billed AS (FROM purchases WHERE abs(epoch_us(receivedAt) - epoch_us(purchaseTime)) <= 86400000000)
SELECT userId, eventTime, reported.purchaseId, purchaseTime, billingCost, isConfirmed,
       billed.purchaseId IS NOT NULL AS isMatched
FROM reported
LEFT JOIN billed
    ON billed.purchaseId = reported.purchaseId
   AND abs(epoch_us(purchaseTime) - epoch_us(eventTime)) <= 3600000000
