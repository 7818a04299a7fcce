WITH early_events AS (FROM clickstream WHERE receivedAt < TIMESTAMPTZ '2025-05-05 00:00:00+00'),
early_purchases AS (FROM purchases WHERE receivedAt < TIMESTAMPTZ '2025-05-05 00:00:00+00'),
published AS (
    WITH clickstream AS (FROM early_events), purchases AS (FROM early_purchases) FROM ${sequence_projection}
), final AS ${sequence_projection},
versions AS (
    SELECT false AS isFinal, published AS content, * FROM published
    UNION ALL
    SELECT true, final, * FROM final
)
SELECT timezone('UTC', purchaseTime)::DATE AS purchaseDate,
       count(*) FILTER (NOT isFinal) AS publishedRows, count(*) FILTER (isFinal) AS finalRows,
       list(content ORDER BY content) FILTER (isFinal)
           IS DISTINCT FROM list(content ORDER BY content) FILTER (NOT isFinal) AS rewritten,
       coalesce(sum(${exact_cost}) FILTER (isFinal AND isConfirmed), 0)::DOUBLE AS finalRevenue
FROM versions
WHERE purchaseTime < TIMESTAMPTZ '2025-05-05 00:00:00+00'
GROUP BY purchaseDate
