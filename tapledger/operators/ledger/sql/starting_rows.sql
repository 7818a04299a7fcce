SELECT *
FROM purchases
WHERE purchaseId IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY purchaseId
    ORDER BY receivedAt DESC, isConfirmed DESC NULLS LAST, billingCost DESC NULLS LAST,
             purchaseTime DESC NULLS LAST
) = 1
