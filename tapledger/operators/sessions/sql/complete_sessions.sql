SELECT *, floor((epoch_us(endTime) - epoch_us(startTime)) / 1e6)::BIGINT AS durationSeconds
FROM ${session_frames}
WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND startTime IS NOT NULL AND endTime IS NOT NULL
