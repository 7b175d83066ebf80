-- uses: shipments
WITH legs AS (
    SELECT *,
           epoch_us(order_approved_at - order_purchase_timestamp) / 1e6 / 86400 AS approval,
           epoch_us(order_delivered_carrier_date - order_approved_at) / 1e6 / 86400 AS handling,
           epoch_us(order_delivered_customer_date - order_delivered_carrier_date) / 1e6 / 86400
               AS transit
    FROM shipments
)
SELECT seller_state, customer_state, count(*) AS shipments,
       median(approval) FILTER (approval >= 0) AS median_approval_days,
       median(handling) FILTER (handling >= 0) AS median_handling_days,
       median(transit) FILTER (transit >= 0) AS median_transit_days,
       100 * count(*) FILTER (on_time) / count(*) AS on_time_pct
FROM legs
GROUP BY ALL
