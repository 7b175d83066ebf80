-- uses: unique_orders
SELECT *, 'existing' AS origin FROM unique_orders
UNION ALL
SELECT * EXCLUDE (update_id, changed_at), 'inserted'
FROM order_updates
ANTI JOIN unique_orders USING (order_id)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_id) = 1
