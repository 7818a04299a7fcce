SELECT purchases.*, sessionId, campaignId, channelId
FROM purchases JOIN ${attribute_by_sequence} USING (purchaseId)
