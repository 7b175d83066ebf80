-- For whole numbers, (2 * a + b) // (2 * b) is a / b rounded half up.
-- uses: delivered_orders, customer_cohorts
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customer_cohorts
    WHERE cohort_month IS NOT NULL
), cells AS (
    SELECT cohort_month, month AS activity_month, cohort_size,
           date_diff('month', cohort_month, month) AS month_offset,
           count(DISTINCT customer_unique_id) AS active_customers
    FROM members
    JOIN delivered_orders USING (customer_unique_id)
    GROUP BY ALL
)
SELECT cohort_month, activity_month, month_offset % 12 AS month_number,
       active_customers, cohort_size,
       (2000 * active_customers + cohort_size) // (2 * cohort_size) / 10 AS retention_pct,
       month_offset
FROM cells
