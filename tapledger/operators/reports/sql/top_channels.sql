SELECT channelId, campaignId, channelRate FROM ${channel_engagement} WHERE channelRate = 1
