-- uses: rfm_by_date
SELECT rate_pct, count(*) FILTER (segment = 'At Risk') AS at_risk_customers,
       (sum(monetary) FILTER (segment = 'At Risk'))::DOUBLE
           / sum(frequency) FILTER (segment = 'At Risk') AS avg_order_value,
       rate_pct * at_risk_customers / 100 * avg_order_value AS potential_revenue,
       100 * potential_revenue / nullif(sum(monetary), 0)::DOUBLE AS gmv_uplift_pct
FROM (SELECT unnest([10, 20])::BIGINT AS rate_pct)
LEFT JOIN rfm_by_date ON days_back = 0
GROUP BY rate_pct
