WITH clickstream AS (SELECT *, NULL AS receivedAt FROM ${clickstream_csv_load})
FROM ${prepare_clicks}
