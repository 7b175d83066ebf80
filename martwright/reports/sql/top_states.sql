-- uses: unit_economics
SELECT row_number() OVER (ORDER BY sum(u.orders) DESC, customer_state) AS rank, customer_state,
       sum(u.orders)::BIGINT AS orders,
       100 * sum(u.orders) / (SELECT sum(orders) FROM unit_economics) AS orders_pct,
       sum(revenue::DECIMAL(38, 2))::DOUBLE AS revenue,
       sum(delivery_cost::DECIMAL(38, 2))::DOUBLE AS delivery_cost
FROM unit_economics u
WHERE customer_state IS NOT NULL
GROUP BY customer_state
QUALIFY rank <= 3
