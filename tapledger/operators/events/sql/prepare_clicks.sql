SELECT * EXCLUDE (receivedAt) FROM ${delivered_clicks}
