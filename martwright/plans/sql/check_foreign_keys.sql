-- uses: staged_values
WITH relations(table_name, column_name, parent_table) AS (VALUES
    ('products_stg', 'product_category_name', 'categories_stg'),
    ('orders_stg', 'customer_id', 'customers_stg'),
    ('order_items_stg', 'order_id', 'orders_stg'),
    ('order_items_stg', 'product_id', 'products_stg'),
    ('order_items_stg', 'seller_id', 'sellers_stg'),
    ('payments_stg', 'order_id', 'orders_stg'),
    ('reviews_stg', 'order_id', 'orders_stg')
)
SELECT c.table_name, c.column_name, c.value AS missing_value, parent_table, count(*) AS row_count
FROM staged_values c
JOIN relations USING (table_name, column_name)
ANTI JOIN staged_values p
    ON p.table_name = parent_table AND p.column_name = c.column_name AND p.value = c.value
WHERE c.value IS NOT NULL
GROUP BY ALL
