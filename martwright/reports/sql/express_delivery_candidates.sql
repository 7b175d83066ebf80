-- uses: sold_lines
WITH rated AS (
    SELECT DISTINCT category, order_id, review_score, delivery_days_actual > 14 AS slow
    FROM sold_lines
    WHERE review_score IS NOT NULL
), prices AS (
    SELECT category, sum(price)::DOUBLE / count(price) AS avg_item_price,
           sum(price) * (SELECT count(price) FROM sold_lines)
               > (SELECT sum(price) FROM sold_lines) * count(price) AS dear
    FROM sold_lines
    GROUP BY category
)
SELECT category, avg_item_price,
       count(*) FILTER (NOT slow) AS fast_orders, count(*) FILTER (slow) AS slow_orders,
       sum(review_score) FILTER (NOT slow) / fast_orders AS avg_score_fast,
       sum(review_score) FILTER (slow) / slow_orders AS avg_score_slow,
       coalesce(dear AND 2 * sum(review_score) FILTER (NOT slow) * slow_orders
                    >= (2 * sum(review_score) FILTER (slow) + slow_orders) * fast_orders,
                false) AS candidate
FROM prices
LEFT JOIN rated USING (category)
GROUP BY category, avg_item_price, dear
