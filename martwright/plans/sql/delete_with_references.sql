-- uses: unique_orders, unique_items, unique_payments, unique_reviews, unique_customers
-- uses: unique_sellers, unique_products, backfill_categories
WITH existing(table_name, row_key) AS (
    SELECT 'orders_stg', order_id FROM unique_orders
    UNION ALL SELECT 'customers_stg', customer_id FROM unique_customers
    UNION ALL SELECT 'products_stg', product_id FROM unique_products
    UNION ALL SELECT 'sellers_stg', seller_id FROM unique_sellers
    UNION ALL SELECT 'categories_stg', product_category_name FROM backfill_categories
), asked AS (
    FROM existing INTERSECT SELECT target_table, key_value FROM delete_requests
), gone_orders(order_id) AS (
    SELECT row_key FROM asked WHERE table_name = 'orders_stg'
    EXCEPT SELECT order_id FROM unique_reviews
), held AS (
    SELECT 'orders_stg', order_id FROM unique_reviews
    UNION SELECT 'customers_stg', customer_id
          FROM unique_orders ANTI JOIN gone_orders USING (order_id)
    UNION SELECT unnest(['products_stg', 'sellers_stg']), unnest([product_id, seller_id])
          FROM unique_items ANTI JOIN gone_orders USING (order_id)
), gone AS (
    FROM asked EXCEPT FROM held
)
SELECT *, 'deleted' AS outcome FROM gone
UNION ALL
SELECT *, 'refused' FROM (FROM asked INTERSECT FROM held)
UNION ALL
SELECT 'order_items_stg', order_id || ':' || order_item_id, 'cascaded'
FROM unique_items SEMI JOIN gone_orders USING (order_id)
UNION ALL
SELECT 'payments_stg', order_id || ':' || payment_sequential, 'cascaded'
FROM unique_payments SEMI JOIN gone_orders USING (order_id)
UNION ALL
SELECT 'products_stg', product_id, 'nulled'
FROM unique_products
WHERE product_category_name IN (SELECT row_key FROM gone WHERE table_name = 'categories_stg')
  AND product_id NOT IN (SELECT row_key FROM gone WHERE table_name = 'products_stg')
