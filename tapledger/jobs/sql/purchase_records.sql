WITH split AS (
    SELECT *, ${csv_fields} AS fields, fields[2] AS timeText
    FROM purchases_csv
    WHERE trim(line, ' ') <> '' AND line <> 'purchaseId,purchaseTime,billingCost,isConfirmed'
)
SELECT *, ${csv_time} AS purchaseTime,
       CASE WHEN timeText IS NOT NULL AND purchaseTime IS NULL THEN 2
            WHEN NOT regexp_full_match(fields[3], '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN 3
            WHEN lower(fields[4]) NOT IN ('true', 'false') THEN 4
       END AS badField
FROM split
