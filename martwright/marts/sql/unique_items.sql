-- The least row of each order item.
SELECT DISTINCT ON (order_id, order_item_id) *
FROM order_items_stg
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
ORDER BY ALL NULLS LAST
