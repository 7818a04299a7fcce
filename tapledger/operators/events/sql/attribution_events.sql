SELECT * EXCLUDE (attributes)
FROM ${prepare_clicks}
WHERE eventType IN ('app_open', 'purchase', 'app_close')
