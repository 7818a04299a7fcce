SELECT campaignId, count(*) AS userCount, count(orderCount) AS buyerCount,
       count(*) FILTER (orderCount > 1) AS repeatBuyers, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       revenue / userCount AS revenuePerUser
FROM ${first_opens} LEFT JOIN ${buyer_totals} USING (userId)
GROUP BY campaignId
