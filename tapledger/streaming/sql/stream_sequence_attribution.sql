WITH timely AS ${timely_events}
FROM (WITH clickstream AS (FROM timely) FROM ${attribute_by_sequence})
