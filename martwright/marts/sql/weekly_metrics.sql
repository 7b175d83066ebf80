-- uses: period_metrics
SELECT period AS week, orders, active_customers, gmv, avg_order_value
FROM period_metrics
WHERE grain = 'week'
