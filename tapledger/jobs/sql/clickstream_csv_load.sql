SELECT fields[1] AS userId, fields[2] AS eventId, eventTime, fields[4] AS eventType, fields[5] AS attributes
FROM ${clickstream_records}
WHERE badField IS NULL
