WITH clickstream AS (SELECT *, NULL AS receivedAt FROM ${clickstream_csv_load}),
purchases AS (SELECT *, NULL AS receivedAt FROM ${purchases_csv_load})
FROM ${sequence_projection}
