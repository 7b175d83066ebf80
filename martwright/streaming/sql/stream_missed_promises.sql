-- uses: latest_images
WITH promises AS (
    SELECT *, order_estimated_delivery_date AS promised_at,
           coalesce(order_delivered_customer_date, (SELECT max(changed_at) FROM order_updates))
               AS as_of
    FROM latest_images
    WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
)
SELECT order_id, if(order_delivered_customer_date IS NULL, 'overdue', 'delivered_late') AS alert,
       order_status, promised_at, epoch_us(as_of - promised_at) / 1e6 / 86400 AS days_late
FROM promises
WHERE as_of > promised_at
