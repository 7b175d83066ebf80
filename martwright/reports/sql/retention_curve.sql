-- uses: cohort_activity
WITH cohorts AS (
    SELECT DISTINCT cohort_month, cohort_size,
           date_diff('month', cohort_month, max(activity_month) OVER ()) AS age
    FROM cohort_activity
), observed AS (
    SELECT *, unnest(range(age + 1)) AS month_offset FROM cohorts
)
SELECT month_offset, count(*) AS cohorts, sum(o.cohort_size)::BIGINT AS cohort_customers,
       coalesce(sum(a.active_customers), 0)::BIGINT AS active_customers,
       100 * coalesce(sum(a.active_customers), 0) / cohort_customers AS retention_pct
FROM observed o
LEFT JOIN cohort_activity a USING (cohort_month, month_offset)
GROUP BY month_offset
