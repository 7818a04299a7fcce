-- The enclosing query's billingCost as a decimal; going through text rounds the value as it is written.
CASE WHEN isfinite(billingCost) THEN billingCost::VARCHAR::DECIMAL(38, 6) END
