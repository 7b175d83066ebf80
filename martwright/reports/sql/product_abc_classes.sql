-- uses: sold_lines
WITH products AS (
    SELECT product_id, category, count(*) AS items_sold, sum(price) AS amount,
           sum(amount) OVER (ORDER BY amount DESC, product_id) AS through,
           sum(amount) OVER () AS total
    FROM sold_lines
    GROUP BY product_id, category
    HAVING amount > 0
)
SELECT product_id, category, items_sold, amount::DOUBLE AS revenue,
       row_number() OVER (ORDER BY through) AS rank,
       row_number() OVER (PARTITION BY category ORDER BY through) AS category_rank,
       (100 * through)::DOUBLE / total::DOUBLE AS cumulative_pct,
       CASE WHEN 100 * (through - amount) < 80 * total THEN 'A'
            WHEN 100 * (through - amount) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM products
