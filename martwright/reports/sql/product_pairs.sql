-- The number of orders that hold both of two products, in both directions.
-- uses: sold_products
SELECT a.product_id, b.product_id AS other, count(*) AS weight
FROM sold_products a
JOIN sold_products b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
