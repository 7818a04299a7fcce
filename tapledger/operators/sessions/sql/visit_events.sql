-- Each timed event of a known user with the number of its visit.
WITH pauses AS (
    SELECT *, epoch_us(eventTime) - epoch_us(lag(eventTime) OVER history) > 1800e6 AS afterPause
    FROM ${prepare_clicks}
    WHERE userId IS NOT NULL AND eventTime IS NOT NULL
    WINDOW history AS (PARTITION BY userId ORDER BY eventTime)
)
SELECT *, count(*) FILTER (afterPause) OVER (PARTITION BY userId ORDER BY eventTime) AS visit FROM pauses
