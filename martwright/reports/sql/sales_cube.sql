-- uses: sold_lines
SELECT grouping(month) = 0 AS by_month, grouping(customer_state) = 0 AS by_state,
       grouping(category) = 0 AS by_category, month, customer_state, category,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers,
       count(*) AS items_sold, sum(price)::DOUBLE AS revenue, sum(freight_value)::DOUBLE AS freight
FROM sold_lines
GROUP BY CUBE (month, customer_state, category)
HAVING items_sold > 0
