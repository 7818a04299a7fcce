WITH winners AS (
    SELECT campaignId, channelId, count(DISTINCT sessionId) AS sessionCount
    FROM ${purchase_projection}
    GROUP BY campaignId, channelId
    QUALIFY row_number() OVER (PARTITION BY campaignId ORDER BY sessionCount DESC, channelId) = 1
)
SELECT winners.*, winners.channelId IS DISTINCT FROM by_rows.channelId AS winnerChanged
FROM winners JOIN ${top_channels} by_rows ON by_rows.campaignId IS NOT DISTINCT FROM winners.campaignId
