WITH projection AS ${purchase_projection}, ranked AS ${ranked_campaigns}
SELECT campaignId, purchaseRows, amount::DOUBLE AS revenue, rate,
       revenue / (SELECT nullif(sum(amount), 0) FROM ranked) AS revenueShare,
       (SELECT sum(amount) FROM ranked WHERE rate <= own.rate AND own.amount IS NOT NULL)
           / (SELECT nullif(sum(amount), 0) FROM ranked) AS cumulativeShare
FROM ranked own
