-- uses: orders_enriched, products_enriched, daily_metrics, weekly_metrics, monthly_metrics
-- uses: customer_cohorts, cohort_activity, order_funnel, rfm_segments, category_performance
-- uses: unit_economics, satisfaction_metrics
WITH controls(mart, amounts) AS (
    SELECT 'orders_enriched', list(order_total_value) FROM orders_enriched
    UNION ALL SELECT 'products_enriched', list(product_weight_g) FROM products_enriched
    UNION ALL SELECT 'daily_metrics', list(gmv) FROM daily_metrics
    UNION ALL SELECT 'weekly_metrics', list(gmv) FROM weekly_metrics
    UNION ALL SELECT 'monthly_metrics', list(gmv) FROM monthly_metrics
    UNION ALL SELECT 'customer_cohorts', list(total_spent) FROM customer_cohorts
    UNION ALL SELECT 'cohort_activity', list(active_customers) FROM cohort_activity
    UNION ALL SELECT 'order_funnel', list(orders_created) FROM order_funnel
    UNION ALL SELECT 'rfm_segments', list(monetary) FROM rfm_segments
    UNION ALL SELECT 'category_performance', list(total_gmv) FROM category_performance
    UNION ALL SELECT 'unit_economics', list(contribution_margin) FROM unit_economics
    UNION ALL SELECT 'satisfaction_metrics', list(reviews_total) FROM satisfaction_metrics
)
SELECT mart, coalesce(len(amounts), 0) AS row_count,
       list_sum(amounts::DECIMAL(38, 2)[])::DOUBLE AS control_total
FROM controls
