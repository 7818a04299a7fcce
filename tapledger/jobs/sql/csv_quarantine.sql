SELECT 'clickstream' AS feed, fileName, lineNo, line, 'eventTime' AS badColumn, fields[badField] AS badValue
FROM ${clickstream_records}
WHERE badField IS NOT NULL
UNION ALL
SELECT 'purchases', fileName, lineNo, line,
       ['purchaseId', 'purchaseTime', 'billingCost', 'isConfirmed'][badField], fields[badField]
FROM ${purchase_records}
WHERE badField IS NOT NULL
