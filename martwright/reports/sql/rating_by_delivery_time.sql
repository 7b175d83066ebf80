-- uses: delivered_orders
SELECT CASE WHEN delivery_days_actual > 30 THEN '30+'
            WHEN delivery_days_actual > 21 THEN '22-30'
            WHEN delivery_days_actual > 14 THEN '15-21'
            WHEN delivery_days_actual > 7 THEN '8-14'
            ELSE '0-7' END AS delivery_bucket,
       count(*) AS orders, sum(review_score) / orders AS avg_score,
       100 * count(*) FILTER (review_score >= 4) / orders AS positive_pct
FROM delivered_orders
WHERE review_score IS NOT NULL AND delivery_days_actual IS NOT NULL
GROUP BY delivery_bucket
