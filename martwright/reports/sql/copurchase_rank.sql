-- uses: product_pairs
WITH RECURSIVE products AS (
    SELECT product_id, count(*) AS neighbours, sum(weight) AS strength, count(*) OVER () AS n
    FROM product_pairs
    GROUP BY product_id
), scores(step, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM products
    UNION ALL
    SELECT step + 1, other, 0.15::DOUBLE / n + 0.85 * sum(score * weight / strength)
    FROM scores
    JOIN products USING (product_id)
    JOIN product_pairs USING (product_id)
    WHERE step < 10
    GROUP BY step, other, n
)
SELECT product_id, neighbours, score FROM scores JOIN products USING (product_id) WHERE step = 10
