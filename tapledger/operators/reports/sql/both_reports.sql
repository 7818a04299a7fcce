-- The two marketing reports of the relation "projection" as one table.
SELECT 'top_campaigns' AS report, campaignId, NULL::VARCHAR AS channelId, amount::DOUBLE AS revenue, rate
FROM ${ranked_campaigns}
WHERE rate <= 10
UNION ALL
SELECT 'top_channels', campaignId, channelId, NULL, channelRate FROM ${ranked_channels} WHERE channelRate = 1
