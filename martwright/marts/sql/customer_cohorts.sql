-- uses: delivered_orders
SELECT customer_unique_id, min(month) AS cohort_month,
       min(order_purchase_timestamp) AS first_order_date,
       count(*) AS total_orders, sum(order_total_value)::DOUBLE AS total_spent
FROM delivered_orders
WHERE customer_unique_id IS NOT NULL
GROUP BY ALL
