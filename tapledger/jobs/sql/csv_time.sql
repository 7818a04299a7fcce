-- The enclosing query's "timeText" as a UTC time, or null if it is not a real one in the feeds' format.
CASE WHEN regexp_full_match(timeText, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}')
     THEN timezone('UTC', try_strptime(timeText, '%Y-%m-%d %H:%M:%S')) END
