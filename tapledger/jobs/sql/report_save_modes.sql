WITH new_report AS ${channel_engagement}, old_report AS (FROM new_report WHERE channelRate = 1)
SELECT *, saveMode = 'error' AS refused
FROM (
    SELECT unnest(['overwrite', 'append']) AS saveMode, * FROM new_report
    UNION ALL
    SELECT unnest(['append', 'ignore', 'error']), * FROM old_report
)
