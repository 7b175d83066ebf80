-- uses: unique_items, delivered_orders, unique_sellers
SELECT *
FROM (
    SELECT order_id, seller_id, sum(freight_value) AS freight
    FROM unique_items
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
JOIN delivered_orders USING (order_id)
LEFT JOIN unique_sellers USING (seller_id)
