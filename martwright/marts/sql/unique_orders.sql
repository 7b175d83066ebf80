-- The least row of each order.
SELECT DISTINCT ON (order_id) *
FROM orders_stg
WHERE order_id IS NOT NULL
ORDER BY ALL NULLS LAST
