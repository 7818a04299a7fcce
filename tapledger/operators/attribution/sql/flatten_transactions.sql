SELECT * EXCLUDE (eventTime) FROM ${attribute_by_sequence}
