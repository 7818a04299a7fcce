WITH projection AS ${purchase_projection}
SELECT campaignId, amount::DOUBLE AS revenue, rate FROM ${ranked_campaigns} WHERE rate <= 10
