-- uses: unique_orders, latest_images
WITH changed AS (FROM latest_images EXCEPT FROM unique_orders)
SELECT *, 'unchanged' AS merge_action FROM unique_orders ANTI JOIN changed USING (order_id)
UNION ALL
SELECT *, if(order_id IN (SELECT order_id FROM unique_orders), 'updated', 'inserted') FROM changed
