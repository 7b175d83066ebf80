-- uses: unique_orders
WITH gaps AS (
    SELECT order_id,
           unnest(['approved_before_purchase', 'shipped_before_approval',
                   'delivered_before_shipping', 'delivered_before_purchase']) AS problem,
           order_status,
           epoch_us(unnest([
               order_purchase_timestamp - order_approved_at,
               order_approved_at - order_delivered_carrier_date,
               order_delivered_carrier_date - order_delivered_customer_date,
               order_purchase_timestamp - order_delivered_customer_date
           ])) / 1e6 / 3600 AS hours_early
    FROM unique_orders
)
SELECT * FROM gaps WHERE hours_early > 0
UNION ALL
SELECT order_id, 'no_purchase_time', order_status, NULL
FROM unique_orders
WHERE order_purchase_timestamp IS NULL
UNION ALL
SELECT order_id, 'delivered_without_time', order_status, NULL
FROM unique_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL
SELECT order_id, 'time_without_delivered', order_status, NULL
FROM unique_orders
WHERE order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL
