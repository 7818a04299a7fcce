SELECT *, ${csv_fields} AS fields, fields[3] AS timeText, ${csv_time} AS eventTime,
       CASE WHEN timeText IS NOT NULL AND eventTime IS NULL THEN 3 END AS badField
FROM clickstream_csv
WHERE trim(line, ' ') <> '' AND line <> 'userId,eventId,eventTime,eventType,attributes'
