SELECT campaignId, sum(${exact_cost})::DOUBLE AS revenue FROM ${confirmed_purchases} GROUP BY campaignId
