-- uses: order_categories
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS held, count(DISTINCT order_id) OVER () AS n
    FROM order_categories
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders,
       orders / a.n AS support, orders / a.held AS confidence_a_to_b,
       orders / b.held AS confidence_b_to_a, orders * a.n / (a.held * b.held) AS lift
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY a.category, b.category, a.n, a.held, b.held
