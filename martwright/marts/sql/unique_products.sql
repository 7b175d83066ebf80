-- The least row of each product.
SELECT DISTINCT ON (product_id) *
FROM products_stg
WHERE product_id IS NOT NULL
ORDER BY ALL NULLS LAST
