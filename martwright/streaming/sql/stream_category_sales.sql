-- uses: sold_lines
SELECT date_trunc('week', order_purchase_timestamp)::TIMESTAMP AS week, category,
       count(DISTINCT order_id) AS orders, count(*) AS items_sold, sum(price)::DOUBLE AS revenue
FROM sold_lines
GROUP BY ALL
