SELECT userId, lastPurchase, orderCount, amount::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY lastPurchase) - 1) // count(*) OVER ())::INTEGER AS recencyScore,
       (1 + 5 * (rank() OVER (ORDER BY orderCount) - 1) // count(*) OVER ())::INTEGER AS frequencyScore,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INTEGER AS spendScore
FROM ${buyer_totals}
