-- uses: true_order_facts
WITH taken AS (
    SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month,
           date_diff('month', cohort_month, month) AS month_offset,
           date_diff('month', cohort_month, max(month) OVER ()) AS age
    FROM true_order_facts
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL AND month IS NOT NULL
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size,
           unnest(range(age + 1)) AS month_offset
    FROM taken
    GROUP BY cohort_month, age
), cells AS (
    SELECT cohort_month, month_offset, cohort_size, count(order_id) AS orders,
           coalesce(sum(order_total_value), 0) AS amount
    FROM grid
    LEFT JOIN taken USING (cohort_month, month_offset)
    GROUP BY ALL
)
SELECT * EXCLUDE (amount), amount::DOUBLE AS gmv,
       (sum(amount) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DOUBLE
           AS cumulative_gmv,
       cumulative_gmv / cohort_size AS value_per_customer
FROM cells
