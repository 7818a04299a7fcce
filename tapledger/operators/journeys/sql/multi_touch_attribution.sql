WITH steps AS ${journey_steps},
touches AS (
    SELECT t.userId, t.journeyNo, t.step, t.campaignId, t.channelId,
           pow(0.5, (epoch_us(max(t.eventTime) OVER (PARTITION BY t.userId, t.journeyNo))
                     - epoch_us(t.eventTime)) / (168 * 3600e6)) AS weight,
           (SELECT coalesce(sum(${exact_cost}), 0)::DOUBLE
            FROM purchases WHERE isConfirmed AND purchases.purchaseId = c.purchaseId) AS worth
    FROM steps t JOIN steps c USING (userId, journeyNo)
    WHERE t.channelId IS NOT NULL AND c.purchaseId IS NOT NULL
), credits AS (
    SELECT campaignId, channelId,
           if(step = min(step) OVER journey, worth, 0) AS firstTouch,
           if(step = max(step) OVER journey, worth, 0) AS lastTouch,
           worth / count(*) OVER journey AS linearCredit,
           worth * weight / sum(weight) OVER journey AS decayCredit
    FROM touches
    WINDOW journey AS (PARTITION BY userId, journeyNo)
)
SELECT campaignId, channelId, sum(firstTouch) AS firstTouch, sum(lastTouch) AS lastTouch,
       sum(linearCredit) AS linearCredit, sum(decayCredit) AS decayCredit
FROM credits
GROUP BY campaignId, channelId
