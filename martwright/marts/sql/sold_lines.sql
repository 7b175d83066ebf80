-- The items of delivered orders whose product exists.
-- uses: unique_items, delivered_orders, products_enriched
SELECT i.*, o.* EXCLUDE (order_id, freight_value), coalesce(category_english, 'Unknown') AS category
FROM unique_items i
JOIN delivered_orders o USING (order_id)
JOIN products_enriched USING (product_id)
