-- uses: category_performance
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY value DESC, category) AS rank,
       category, value
FROM (
    SELECT category,
           unnest(['orders', 'revenue', 'avg_item_price', 'avg_review_score']) AS metric,
           unnest([orders, revenue, avg_item_price, avg_review_score]) AS value
    FROM category_performance
)
WHERE value IS NOT NULL AND (metric <> 'avg_review_score' OR value >= 4.4)
QUALIFY rank <= 3
