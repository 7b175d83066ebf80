-- uses: unique_categories, unique_customers, unique_sellers, dedup_geolocation, unique_products
-- uses: unique_orders, unique_items, unique_payments, unique_reviews
SELECT *
FROM (VALUES
    ('product_categories', (SELECT count(*) FROM unique_categories)),
    ('customers', (SELECT count(*) FROM unique_customers)),
    ('sellers', (SELECT count(*) FROM unique_sellers)),
    ('geolocation', (SELECT count(*) FROM dedup_geolocation)),
    ('products', (SELECT count(*) FROM unique_products)),
    ('orders', (SELECT count(*) FROM unique_orders)),
    ('order_items', (SELECT count(*) FROM unique_items)),
    ('order_payments', (SELECT count(*) FROM unique_payments)),
    ('order_reviews', (SELECT count(*) FROM unique_reviews))
) AS counts(table_name, row_count)
