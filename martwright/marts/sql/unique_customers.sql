-- The least row of each customer account.
SELECT DISTINCT ON (customer_id) *
FROM customers_stg
WHERE customer_id IS NOT NULL
ORDER BY ALL NULLS LAST
