-- Sets grow by one category at a time, and only frequent ones are extended.
-- uses: order_categories
WITH RECURSIVE members AS (
    SELECT *, count(DISTINCT order_id) OVER () AS n FROM order_categories
), held(order_id, categories, n) AS (
    SELECT order_id, [category], n
    FROM members
    QUALIFY count(*) OVER (PARTITION BY category) >= greatest(3, n / 500)
    UNION ALL
    SELECT order_id, list_append(categories, category), held.n
    FROM held
    JOIN members USING (order_id)
    WHERE category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(3, held.n / 500)
)
SELECT array_to_string(categories, '|') AS categories, len(held.categories) AS set_size,
       count(*) AS orders, count(*) / n AS support
FROM held
GROUP BY held.categories, n
