SELECT userId,
       count(*) FILTER (eventType = 'app_open') AS openCount,
       count(*) FILTER (eventType = 'app_close') AS closeCount,
       count(*) FILTER (eventType = 'app_open' AND lastType = 'app_open') AS nestedOpens,
       count(*) FILTER (eventType = 'app_close' AND lastType IS DISTINCT FROM 'app_open') AS strayCloses,
       count(*) FILTER (eventType = 'app_open' AND num % 2 = 0) AS lostOpens,
       arg_max(eventType, num) = 'app_open' AS endsOpen
FROM (SELECT *, lag(eventType) OVER (PARTITION BY userId ORDER BY num) AS lastType FROM ${session_boundaries})
GROUP BY userId
HAVING nestedOpens > 0 OR strayCloses > 0 OR endsOpen
