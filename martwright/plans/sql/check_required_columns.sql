-- uses: staged_values
SELECT table_name, column_name, row_id, count(*) AS row_count
FROM staged_values
WHERE value IS NULL AND table_name || '.' || column_name IN (
    'customers_stg.customer_unique_id', 'geolocation_stg.geolocation_zip_code_prefix',
    'orders_stg.customer_id', 'order_items_stg.order_id', 'order_items_stg.order_item_id',
    'order_items_stg.product_id', 'order_items_stg.seller_id', 'payments_stg.order_id',
    'payments_stg.payment_sequential', 'reviews_stg.order_id'
)
GROUP BY ALL
