WITH entries AS (
    SELECT purchaseId, purchaseTime, billingCost, isConfirmed, false AS isDeleted, receivedAt AS validFrom,
           false AS isUpdate, NULL AS updateId
    FROM ${starting_rows}
    UNION
    SELECT purchaseId, if(isDeleted, NULL, purchaseTime), if(isDeleted, NULL, billingCost),
           if(isDeleted, NULL, isConfirmed), isDeleted, updatedAt, true, updateId
    FROM purchase_updates
), changes AS (
    SELECT *, struct_pack(purchaseTime, billingCost, isConfirmed, isDeleted) AS content
    FROM entries
    QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY purchaseId ORDER BY isUpdate, validFrom, updateId)
)
SELECT purchaseId, (row_number() OVER versions)::INTEGER AS versionNo, purchaseTime, billingCost, isConfirmed,
       isDeleted, validFrom, lead(validFrom) OVER versions AS validTo
FROM changes
WINDOW versions AS (PARTITION BY purchaseId ORDER BY isUpdate, validFrom, updateId)
