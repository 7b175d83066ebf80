-- For whole numbers, (2 * a + b) // (2 * b) is a / b rounded half up.
-- uses: unique_orders
WITH stages AS (
    SELECT date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS month,
           count(*) AS created,
           count(*) FILTER (order_status NOT IN ('canceled', 'unavailable')) AS approved,
           count(order_delivered_carrier_date) AS shipped,
           count(order_delivered_customer_date) AS delivered,
           count(*) FILTER (order_status = 'delivered') AS completed
    FROM unique_orders
    GROUP BY ALL
)
SELECT month, created AS orders_created, approved AS orders_approved, shipped AS orders_shipped,
       delivered AS orders_delivered, completed AS orders_completed,
       (2000 * approved + created) // (2 * created) / 10 AS approval_rate,
       (2000 * shipped + approved) // nullif(2 * approved, 0) / 10 AS shipping_rate,
       (2000 * delivered + shipped) // nullif(2 * shipped, 0) / 10 AS delivery_rate,
       (2000 * completed + created) // (2 * created) / 10 AS completion_rate
FROM stages
