-- uses: sold_lines
WITH grid AS (
    SELECT category,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH)
                   FROM sold_lines)) AS month
    FROM (SELECT DISTINCT category FROM sold_lines WHERE month IS NOT NULL)
), cells AS (
    SELECT category, month, count(order_id) AS items_sold, coalesce(sum(price), 0) AS amount,
           lag(amount) OVER (PARTITION BY category ORDER BY month) AS previous,
           sum(amount) OVER (PARTITION BY month) AS total
    FROM grid
    LEFT JOIN sold_lines USING (category, month)
    GROUP BY category, month
)
SELECT category, month, items_sold, amount::DOUBLE AS revenue,
       (100 * amount)::DOUBLE / nullif(total, 0)::DOUBLE AS share_pct,
       row_number() OVER (PARTITION BY month ORDER BY amount DESC, category) AS rank,
       (100 * (amount - previous))::DOUBLE / nullif(previous, 0)::DOUBLE AS growth_pct
FROM cells
