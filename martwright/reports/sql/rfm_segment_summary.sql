-- uses: rfm_by_date
SELECT segment, count(*) AS customers, 100 * count(*) / sum(count(*)) OVER () AS customers_pct,
       sum(monetary)::DOUBLE AS revenue,
       (100 * sum(monetary))::DOUBLE / nullif(sum(sum(monetary)) OVER (), 0)::DOUBLE AS revenue_pct,
       revenue / count(monetary) AS avg_lifetime_value
FROM rfm_by_date
WHERE days_back = 0
GROUP BY segment
