SELECT *
FROM (VALUES
    ('product_categories', (SELECT count(*) FROM categories_stg)),
    ('customers', (SELECT count(*) FROM customers_stg)),
    ('sellers', (SELECT count(*) FROM sellers_stg)),
    ('geolocation', (SELECT count(*) FROM geolocation_stg)),
    ('products', (SELECT count(*) FROM products_stg)),
    ('orders', (SELECT count(*) FROM orders_stg)),
    ('order_items', (SELECT count(*) FROM order_items_stg)),
    ('order_payments', (SELECT count(*) FROM payments_stg)),
    ('order_reviews', (SELECT count(*) FROM reviews_stg))
) AS counts(table_name, staged_rows)
