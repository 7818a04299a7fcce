WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY campaignId) AS audience
    FROM (SELECT DISTINCT userId, campaignId FROM ${prepare_clicks})
    WHERE userId IS NOT NULL AND campaignId IS NOT NULL
)
SELECT a.campaignId AS campaignA, b.campaignId AS campaignB, a.audience AS usersA, b.audience AS usersB,
       count(*) AS sharedUsers, sharedUsers / (usersA + usersB - sharedUsers) AS overlapShare
FROM members a JOIN members b ON a.userId = b.userId AND a.campaignId < b.campaignId
GROUP BY campaignA, campaignB, usersA, usersB
