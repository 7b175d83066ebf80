-- uses: daily_metrics
WITH days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_metrics
), series AS (
    SELECT date, coalesce(orders, 0) AS orders, coalesce(gmv, 0)::DECIMAL(38, 2) AS amount,
           row_number() OVER (ORDER BY date) AS n
    FROM days
    LEFT JOIN daily_metrics USING (date)
), smoothed AS (
    SELECT date, orders, amount::DOUBLE AS gmv,
           if(n >= 7, sum(amount) OVER (ORDER BY n ROWS 6 PRECEDING), NULL)::DOUBLE / 7
               AS gmv_avg_7d,
           if(n >= 28, sum(amount) OVER (ORDER BY n ROWS 27 PRECEDING), NULL)::DOUBLE / 28
               AS gmv_avg_28d,
           (sum(amount) OVER (ORDER BY n))::DOUBLE AS cumulative_gmv
    FROM series
)
SELECT now.*, now.gmv_avg_28d / nullif(earlier.gmv_avg_28d, 0) AS yoy_ratio
FROM smoothed now
LEFT JOIN smoothed earlier ON earlier.date = now.date - 364
