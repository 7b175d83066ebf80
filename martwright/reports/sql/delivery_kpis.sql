-- uses: delivered_orders
SELECT count(*) AS orders, sum(freight_value)::DOUBLE / count(freight_value) AS avg_freight,
       (100 * sum(freight_value))::DOUBLE / nullif(sum(order_total_value), 0)::DOUBLE
           AS freight_share_pct,
       100 * count(*) FILTER (on_time) / nullif(orders, 0) AS on_time_pct,
       sum(actual_us) / 1e6 / (86400 * count(actual_us)) AS avg_delivery_days
FROM delivered_orders
