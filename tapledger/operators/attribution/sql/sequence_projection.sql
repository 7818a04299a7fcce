SELECT * EXCLUDE (receivedAt) FROM ${transactions_to_projection}
