-- uses: unique_items, unique_orders
SELECT DISTINCT order_id, product_id
FROM unique_items
JOIN unique_orders USING (order_id)
WHERE order_status = 'delivered' AND product_id IS NOT NULL
