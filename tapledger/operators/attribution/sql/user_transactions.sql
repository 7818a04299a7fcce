WITH lists AS (
    SELECT userId,
           list(struct_pack(purchaseId, sessionId, campaignId, channelId) ORDER BY eventTime DESC) AS bought
    FROM ${attribute_by_sequence}
    GROUP BY userId
)
SELECT users.userId, coalesce(bought, []) AS transactions
FROM (SELECT DISTINCT userId FROM ${collapse_simultaneous_events}) users
LEFT JOIN lists ON lists.userId IS NOT DISTINCT FROM users.userId
