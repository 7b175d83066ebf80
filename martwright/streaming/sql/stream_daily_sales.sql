-- uses: latest_images, unique_items
SELECT order_purchase_timestamp::DATE AS date, count(DISTINCT order_id) AS orders,
       count(order_item_id) AS items_sold, sum(price + freight_value)::DOUBLE AS gmv
FROM latest_images
LEFT JOIN unique_items USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
