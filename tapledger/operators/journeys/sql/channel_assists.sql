SELECT channelId, count(*) FILTER (channels[1] = channelId) AS began,
       count(*) FILTER (list_contains(channels[1:-2], channelId)) AS assisted,
       count(*) FILTER (channels[-1] = channelId) AS closed, assisted / nullif(closed, 0) AS assistRatio
FROM (
    SELECT channels, unnest(list_distinct(channels)) AS channelId
    FROM ${purchase_journeys}
    WHERE purchaseId IS NOT NULL
)
GROUP BY channelId
