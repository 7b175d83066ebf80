-- uses: customer_cohorts
SELECT total_orders, count(*) AS customers,
       100 * customers / (SELECT count(*) FROM customer_cohorts) AS customers_pct
FROM customer_cohorts
GROUP BY total_orders
