-- Every row up for loading, with its own faults and the parents it needs as 'table:key'.
-- uses: backfill_categories, unique_customers, unique_sellers, dedup_geolocation, unique_products
-- uses: unique_orders, unique_items, unique_payments, unique_reviews
WITH offered(table_name, id, added, has_null, too_long, bad_score, parents) AS (
    SELECT 'product_categories', product_category_name, backfilled, product_category_name IS NULL,
           greatest(length(product_category_name), length(product_category_name_english)) > 50,
           false, []
    FROM (FROM backfill_categories
          UNION ALL SELECT *, false FROM categories_stg WHERE product_category_name IS NULL)
    UNION ALL
    SELECT 'customers', customer_id, false, customer_id || customer_unique_id IS NULL,
           greatest(length(customer_id), length(customer_unique_id)) > 32
               OR length(customer_zip_code_prefix) > 5 OR length(customer_city) > 50
               OR length(customer_state) > 2,
           false, []
    FROM (FROM unique_customers UNION ALL FROM customers_stg WHERE customer_id IS NULL)
    UNION ALL
    SELECT 'sellers', seller_id, false, seller_id IS NULL,
           length(seller_id) > 32 OR length(seller_zip_code_prefix) > 5
               OR length(seller_city) > 50 OR length(seller_state) > 2,
           false, []
    FROM (FROM unique_sellers UNION ALL FROM sellers_stg WHERE seller_id IS NULL)
    UNION ALL
    SELECT 'geolocation', NULL, false, geolocation_zip_code_prefix IS NULL,
           length(geolocation_zip_code_prefix) > 5 OR length(geolocation_city) > 50
               OR length(geolocation_state) > 2,
           false, []
    FROM dedup_geolocation
    UNION ALL
    SELECT 'products', product_id, false, product_id IS NULL,
           length(product_id) > 32 OR length(product_category_name) > 50,
           false, ['product_categories:' || product_category_name]
    FROM (FROM unique_products UNION ALL FROM products_stg WHERE product_id IS NULL)
    UNION ALL
    SELECT 'orders', order_id, false, order_id || customer_id IS NULL,
           greatest(length(order_id), length(customer_id)) > 32 OR length(order_status) > 20,
           false, ['customers:' || customer_id]
    FROM (FROM unique_orders UNION ALL FROM orders_stg WHERE order_id IS NULL)
    UNION ALL
    SELECT 'order_items', NULL, false, order_id || order_item_id || product_id || seller_id IS NULL,
           greatest(length(order_id), length(product_id), length(seller_id)) > 32,
           false, ['orders:' || order_id, 'products:' || product_id, 'sellers:' || seller_id]
    FROM (FROM unique_items UNION ALL FROM order_items_stg WHERE order_id || order_item_id IS NULL)
    UNION ALL
    SELECT 'order_payments', NULL, false, order_id || payment_sequential IS NULL,
           length(order_id) > 32 OR length(payment_type) > 20,
           false, ['orders:' || order_id]
    FROM (FROM unique_payments
          UNION ALL FROM payments_stg WHERE order_id || payment_sequential IS NULL)
    UNION ALL
    SELECT 'order_reviews', NULL, false, review_id || order_id IS NULL,
           greatest(length(review_id), length(order_id)) > 32,
           review_score NOT BETWEEN 1 AND 5, ['orders:' || order_id]
    FROM (FROM unique_reviews UNION ALL FROM reviews_stg WHERE review_id IS NULL)
)
SELECT table_name, table_name || ':' || id AS id, added, has_null,
       coalesce(too_long, false) AS too_long, coalesce(bad_score, false) AS bad_score,
       parents[1] AS parent_1, parents[2] AS parent_2, parents[3] AS parent_3
FROM offered
