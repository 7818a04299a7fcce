SELECT DISTINCT userId, eventId, eventTime, eventType, attributes FROM ${timely_events}
