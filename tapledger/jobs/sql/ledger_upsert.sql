WITH newest AS (
    FROM purchase_updates
    QUALIFY row_number() OVER (PARTITION BY purchaseId ORDER BY updatedAt DESC, updateId DESC) = 1
)
SELECT purchaseId, purchaseTime, billingCost, isConfirmed, updateId FROM newest WHERE NOT isDeleted
UNION ALL
SELECT purchaseId, purchaseTime, billingCost, isConfirmed, NULL
FROM ${starting_rows} ANTI JOIN newest USING (purchaseId)
