WITH keyed(table_name, key_id, key_position, positioned, content) AS (
    SELECT 'orders_stg', order_id, NULL::INT, false, to_json(t) FROM orders_stg t
    UNION ALL SELECT 'order_items_stg', order_id, order_item_id, true, to_json(t)
              FROM order_items_stg t
    UNION ALL SELECT 'payments_stg', order_id, payment_sequential, true, to_json(t)
              FROM payments_stg t
    UNION ALL SELECT 'reviews_stg', review_id, NULL, false, to_json(t) FROM reviews_stg t
    UNION ALL SELECT 'customers_stg', customer_id, NULL, false, to_json(t) FROM customers_stg t
    UNION ALL SELECT 'sellers_stg', seller_id, NULL, false, to_json(t) FROM sellers_stg t
    UNION ALL SELECT 'products_stg', product_id, NULL, false, to_json(t) FROM products_stg t
    UNION ALL SELECT 'categories_stg', product_category_name, NULL, false, to_json(t)
              FROM categories_stg t
)
SELECT table_name, key_id, key_position,
       CASE WHEN key_id IS NULL OR (positioned AND key_position IS NULL) THEN 'null_key'
            WHEN count(DISTINCT content) > 1 THEN 'conflict'
            WHEN count(*) > 1 THEN 'exact_repeat' END AS problem,
       count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY table_name, key_id, key_position, positioned
HAVING problem IS NOT NULL
