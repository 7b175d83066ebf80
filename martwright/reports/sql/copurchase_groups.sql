-- A product passes its id along every chain of links, starting only if no neighbour's is less.
-- uses: sold_products, product_pairs
WITH RECURSIVE linked AS (
    FROM product_pairs WHERE weight >= 2
), products AS (
    SELECT product_id, count(other) AS links, min(other) AS least_neighbour
    FROM (SELECT DISTINCT product_id FROM sold_products)
    LEFT JOIN linked USING (product_id)
    GROUP BY ALL
), reached(product_id, origin) AS (
    SELECT product_id, product_id FROM products WHERE links = 0 OR product_id < least_neighbour
    UNION
    SELECT other, origin FROM reached JOIN linked USING (product_id) WHERE origin < other
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       links
FROM reached
JOIN products USING (product_id)
GROUP BY product_id, links
