-- The least translation of each category name.
SELECT DISTINCT ON (product_category_name) *
FROM categories_stg
WHERE product_category_name IS NOT NULL
ORDER BY ALL NULLS LAST
