-- Each complete session with each event inside it, of which its own open is always one.
SELECT s.*, e.eventTime, e.eventType
FROM ${complete_sessions} s
JOIN clickstream e ON e.userId = s.userId AND e.eventTime BETWEEN s.startTime AND s.endTime
