SELECT purchaseId, purchaseTime, billingCost, isConfirmed, sessionId, campaignId, channelId
FROM purchases JOIN ${attribute_by_interval} USING (purchaseId)
