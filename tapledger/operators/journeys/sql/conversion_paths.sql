SELECT array_to_string(
           list_filter(channels, lambda channel, place: place = 1 OR channel <> channels[place - 1]), ' > '
       ) AS channelPath,
       count(*) AS journeyCount, count(purchaseId) AS conversions,
       conversions / journeyCount AS conversionRate, avg(len(channels)) AS meanTouches
FROM ${purchase_journeys}
WHERE len(channels) > 0
GROUP BY channelPath
