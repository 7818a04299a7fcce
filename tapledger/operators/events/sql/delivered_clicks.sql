-- The prepared clicks with the time at which each was received.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(attributes) THEN attributes END AS doc FROM ${repair_attributes}
)
SELECT userId, eventId, eventTime, eventType, attributes,
       CASE WHEN eventType = 'app_open' THEN json_extract_string(doc, '$.campaign_id') END AS campaignId,
       CASE WHEN eventType = 'app_open' THEN json_extract_string(doc, '$.channel_id') END AS channelId,
       CASE WHEN eventType = 'purchase' THEN json_extract_string(doc, '$.purchase_id') END AS purchaseId,
       receivedAt
FROM parsed
