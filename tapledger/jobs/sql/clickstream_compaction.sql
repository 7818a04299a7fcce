SELECT userId, eventId, eventTime, eventType, attributes, min(receivedAt) AS firstReceived,
       max(receivedAt) AS lastReceived, timezone('UTC', eventTime)::DATE AS eventDate
FROM clickstream
GROUP BY ALL
