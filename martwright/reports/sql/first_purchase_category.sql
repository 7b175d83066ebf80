-- uses: numbered_purchases, order_categories
SELECT category, count(*) AS customers,
       sum(order_total_value)::DOUBLE / count(order_total_value) AS avg_first_order_value,
       sum(total_orders) / customers AS avg_orders,
       100 * count(*) FILTER (total_orders >= 2) / customers AS repeat_rate_pct
FROM numbered_purchases
JOIN order_categories USING (order_id)
WHERE nth = 1
GROUP BY category
