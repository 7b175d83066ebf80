-- uses: winback_audience, sold_lines
WITH popular AS (
    SELECT category, count(*) AS popularity FROM sold_lines WHERE category <> 'Unknown' GROUP BY ALL
), own AS (
    SELECT customer_unique_id, category, count(*) AS n FROM sold_lines GROUP BY ALL
)
SELECT customer_unique_id,
       row_number() OVER (
           PARTITION BY customer_unique_id ORDER BY n DESC NULLS LAST, popularity DESC, category
       ) AS rank,
       category, coalesce(n, 0) AS own_items, if(n > 0, 'history', 'popular') AS reason
FROM (SELECT *, unnest((SELECT list(category) FROM popular)) AS category FROM winback_audience)
JOIN popular USING (category)
LEFT JOIN own USING (customer_unique_id, category)
QUALIFY rank <= 3
