WITH clickstream AS (SELECT *, NULL AS receivedAt FROM ${clickstream_csv_load}),
purchases AS ${purchases_csv_load}
FROM ${purchase_projection}
