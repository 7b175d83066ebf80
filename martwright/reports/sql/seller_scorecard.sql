-- uses: unique_sellers, unique_items, delivered_orders
WITH lines AS (
    SELECT seller_id, order_id, price, on_time, review_score,
           order_delivered_carrier_date > shipping_limit_date AS late,
           row_number() OVER (PARTITION BY seller_id, order_id) = 1 AS once
    FROM unique_items
    JOIN delivered_orders USING (order_id)
)
SELECT seller_id, seller_state, count(DISTINCT order_id) AS orders, count(order_id) AS items_sold,
       sum(price)::DOUBLE AS revenue,
       100 * count(*) FILTER (late) / nullif(count(late), 0) AS late_handover_pct,
       100 * count(*) FILTER (once AND on_time) / nullif(orders, 0) AS on_time_pct,
       sum(review_score) FILTER (once) / count(review_score) FILTER (once) AS avg_review_score
FROM unique_sellers
LEFT JOIN lines USING (seller_id)
GROUP BY seller_id, seller_state
