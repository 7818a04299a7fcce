SELECT userId, page,
       list(struct_pack(purchaseId, sessionId, campaignId, channelId) ORDER BY eventTime DESC) AS transactions
FROM (
    SELECT *, (row_number() OVER (PARTITION BY userId ORDER BY eventTime DESC) - 1) // 10000 AS page
    FROM ${attribute_by_sequence}
)
GROUP BY userId, page
