SELECT rate, campaignId, revenue FROM ${top_campaigns}
