-- uses: customer_cohorts
SELECT count(*) AS customers, count(*) FILTER (total_orders >= 2) AS repeat_customers,
       100 * repeat_customers / nullif(customers, 0) AS repeat_rate_pct
FROM customer_cohorts
