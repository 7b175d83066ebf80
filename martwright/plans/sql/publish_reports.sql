-- uses: repeat_rate, retention_curve, rfm_segment_summary, funnel_summary, delivery_kpis
SELECT *
FROM (VALUES
    ('customers', (SELECT customers::DOUBLE FROM repeat_rate)),
    ('repeat_rate_pct', (SELECT repeat_rate_pct FROM repeat_rate)),
    ('month_1_retention_pct', (SELECT retention_pct FROM retention_curve WHERE month_offset = 1)),
    ('at_risk_revenue_pct',
     (SELECT revenue_pct FROM rfm_segment_summary WHERE segment = 'At Risk')),
    ('approved_pct', (SELECT pct_of_created FROM funnel_summary WHERE stage = 'approved')),
    ('delivered_pct', (SELECT pct_of_created FROM funnel_summary WHERE stage = 'delivered')),
    ('avg_freight', (SELECT avg_freight FROM delivery_kpis)),
    ('freight_share_pct', (SELECT freight_share_pct FROM delivery_kpis)),
    ('on_time_pct', (SELECT on_time_pct FROM delivery_kpis)),
    ('avg_delivery_days', (SELECT avg_delivery_days FROM delivery_kpis))
) AS headlines(metric, value)
