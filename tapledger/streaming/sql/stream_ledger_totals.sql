SELECT timezone('UTC', purchaseTime)::DATE AS purchaseDate, count(*) AS orderCount,
       count(*) FILTER (isConfirmed) AS confirmedCount,
       coalesce(sum(${exact_cost}) FILTER (isConfirmed), 0)::DOUBLE AS revenue
FROM ${ledger_upsert}
GROUP BY purchaseDate
