WITH users AS (
    SELECT campaignId, userId, count(DISTINCT withheld) > 1 AS conflicted, min(withheld) AS withheld,
           min(assignedAt) AS start
    FROM campaign_holdout
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), clicks AS ${prepare_clicks},
sales AS (FROM purchases JOIN ${attribute_by_interval} USING (purchaseId) WHERE isConfirmed),
members AS (
    SELECT campaignId, withheld,
           withheld AND EXISTS (
               FROM clicks c
               WHERE c.userId = u.userId AND c.campaignId = u.campaignId
                 AND eventTime >= start AND eventTime < start + INTERVAL 672 HOUR
           ) AS leaked,
           (
               SELECT coalesce(sum(${exact_cost}), 0)::DOUBLE
               FROM sales s
               WHERE s.userId = u.userId AND eventTime >= start - INTERVAL 672 HOUR AND eventTime < start
           ) AS priorValue
    FROM users u
    WHERE NOT conflicted
)
SELECT campaignId, count(incomplete) AS incompleteRows, count(conflicted) AS conflictedUsers,
       count(withheld) AS memberCount, count(*) FILTER (leaked) AS leakedUsers,
       (avg(priorValue) FILTER (NOT withheld) - avg(priorValue) FILTER (withheld))
           / nullif(sqrt((var_samp(priorValue) FILTER (NOT withheld) + var_samp(priorValue) FILTER (withheld)) / 2), 0)
           AS priorImbalance
FROM (
    FROM members
    UNION ALL BY NAME SELECT campaignId, conflicted FROM users WHERE conflicted
    UNION ALL BY NAME SELECT campaignId, true AS incomplete FROM campaign_holdout
                      WHERE userId IS NULL OR campaignId IS NULL OR withheld IS NULL
)
GROUP BY campaignId
