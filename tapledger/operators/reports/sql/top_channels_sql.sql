SELECT channelRate, channelId, campaignId FROM ${top_channels}
