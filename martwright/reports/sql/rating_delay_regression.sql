-- uses: delivered_orders
WITH points AS (
    SELECT customer_state, review_score AS y, delivery_days_actual / 7 AS x
    FROM delivered_orders
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT if(grouping(customer_state) = 1, 'all', 'state') AS scope, customer_state,
       count(*) AS orders,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope_per_week,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r_squared
FROM points
GROUP BY ROLLUP (customer_state)
