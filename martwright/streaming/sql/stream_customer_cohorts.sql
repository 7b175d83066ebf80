-- uses: true_order_facts
SELECT customer_unique_id, min(month) AS cohort_month,
       min(order_purchase_timestamp) AS first_order_date,
       max(order_purchase_timestamp) AS last_order_date,
       count(*) AS total_orders, sum(order_total_value)::DOUBLE AS total_spent
FROM true_order_facts
WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
GROUP BY ALL
