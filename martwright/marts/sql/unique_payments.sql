-- The least row of each payment.
SELECT DISTINCT ON (order_id, payment_sequential) *
FROM payments_stg
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
ORDER BY ALL NULLS LAST
