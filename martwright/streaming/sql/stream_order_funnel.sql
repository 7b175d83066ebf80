-- For whole numbers, (2 * a + b) // (2 * b) is a / b rounded half up.
-- uses: upsert_orders
SELECT date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS month,
       count(*) AS orders_created,
       count(*) FILTER (order_status NOT IN ('canceled', 'unavailable')) AS orders_approved,
       count(order_delivered_carrier_date) AS orders_shipped,
       count(order_delivered_customer_date) AS orders_delivered,
       count(*) FILTER (order_status = 'delivered') AS orders_completed,
       (2000 * orders_approved + orders_created) // (2 * orders_created) / 10 AS approval_rate,
       (2000 * orders_shipped + orders_approved) // nullif(2 * orders_approved, 0) / 10
           AS shipping_rate,
       (2000 * orders_delivered + orders_shipped) // nullif(2 * orders_shipped, 0) / 10
           AS delivery_rate,
       (2000 * orders_completed + orders_created) // (2 * orders_created) / 10 AS completion_rate
FROM upsert_orders
GROUP BY month
