-- uses: order_facts
WITH tracked AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS bought,
           order_estimated_delivery_date::DATE AS due,
           least(order_delivered_customer_date::DATE, max(bought) OVER () + 1) - bought AS days_open
    FROM order_facts
    WHERE bought IS NOT NULL
      AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
      AND (order_status IS DISTINCT FROM 'delivered' OR order_delivered_customer_date IS NOT NULL)
)
SELECT bought + age AS date, customer_state, count(*) AS open_orders,
       count(*) FILTER (bought + age >= due) AS overdue_orders, sum(age) / count(*) AS avg_age_days
FROM (SELECT *, unnest(range(days_open))::INT AS age FROM tracked)
GROUP BY ALL
