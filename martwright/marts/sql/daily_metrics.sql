-- uses: period_metrics
SELECT period::DATE AS date, * EXCLUDE (grain, period, unique_customers)
FROM period_metrics
WHERE grain = 'day'
