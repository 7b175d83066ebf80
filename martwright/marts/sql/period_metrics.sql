-- The sales figures of every day, week and month.
-- uses: delivered_orders
SELECT grain,
       date_trunc(grain, order_purchase_timestamp)::TIMESTAMP AS period,
       count(*) AS orders,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_unique_id) AS unique_customers,
       sum(order_total_value)::DOUBLE AS gmv,
       gmv / count(order_total_value) AS avg_order_value,
       sum(order_value)::DOUBLE AS revenue,
       sum(freight_value)::DOUBLE AS freight_revenue
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM delivered_orders)
GROUP BY grain, period
