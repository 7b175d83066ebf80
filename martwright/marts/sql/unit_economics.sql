-- For whole numbers, (2 * a + sign(a) * abs(b)) // (2 * b) is a / b rounded half away from zero.
-- uses: delivered_orders
WITH cents AS (
    SELECT month, customer_state, count(*) AS orders,
           (100 * sum(order_value))::HUGEINT AS sales, count(order_value) AS n_sales,
           (100 * sum(freight_value))::HUGEINT AS cost, count(freight_value) AS n_cost,
           (100 * sum(order_value - freight_value))::HUGEINT AS margin,
           count(order_value - freight_value) AS n_margin
    FROM delivered_orders
    GROUP BY ALL
)
SELECT month, customer_state, orders,
       sales / 100 AS revenue, cost / 100 AS delivery_cost, margin / 100 AS contribution_margin,
       (2 * sales + sign(sales) * n_sales) // (2 * n_sales) / 100 AS avg_revenue_per_order,
       (2 * cost + sign(cost) * n_cost) // (2 * n_cost) / 100 AS avg_delivery_cost_per_order,
       (2 * margin + sign(margin) * n_margin) // (2 * n_margin) / 100 AS avg_margin_per_order,
       (2000 * (sales - cost) + sign(sales - cost) * abs(sales)) // nullif(2 * sales, 0) / 10
           AS margin_pct
FROM cents
