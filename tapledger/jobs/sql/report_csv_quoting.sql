WITH spelled AS (
    SELECT quoting, report, revenue, rate, [nullif(campaignId, ''), nullif(channelId, '')] AS ids,
           list_transform(ids, lambda id: CASE WHEN NOT regexp_matches(id, '[,"\r\n]') THEN id
                                               WHEN quoting = 'doubled' THEN replace(id, '"', '""')
                                               ELSE replace(replace(id, '\', '\\'), '"', '\"') END) AS texts
    FROM (SELECT unnest(['backslash', 'doubled']) AS quoting, * FROM ${marketing_reports})
)
SELECT quoting, report, ids[1] AS campaignId, ids[2] AS channelId, revenue, rate,
       texts[1] AS campaignText, texts[2] AS channelText
FROM spelled
