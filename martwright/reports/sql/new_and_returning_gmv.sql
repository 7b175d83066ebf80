-- uses: true_order_facts
WITH taken AS (
    SELECT *, list(DISTINCT month) OVER (PARTITION BY customer_unique_id) AS months
    FROM true_order_facts
    WHERE order_status = 'delivered' AND month IS NOT NULL
)
SELECT month,
       CASE WHEN customer_unique_id IS NULL THEN 'unknown'
            WHEN month = list_min(months) THEN 'new'
            WHEN list_contains(months, month - INTERVAL 1 MONTH) THEN 'retained'
            ELSE 'reactivated' END AS buyer_type,
       count(DISTINCT customer_unique_id) AS customers, count(*) AS orders,
       sum(order_total_value)::DOUBLE AS gmv
FROM taken
GROUP BY ALL
