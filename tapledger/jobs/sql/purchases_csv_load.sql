SELECT fields[1] AS purchaseId, purchaseTime, try_cast(fields[3] AS DOUBLE) AS billingCost,
       lower(fields[4]) = 'true' AS isConfirmed
FROM ${purchase_records}
WHERE badField IS NULL
