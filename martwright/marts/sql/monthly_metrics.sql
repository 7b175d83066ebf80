-- uses: period_metrics
SELECT period AS month, * EXCLUDE (grain, period)
FROM period_metrics
WHERE grain = 'month'
