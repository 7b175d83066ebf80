-- uses: unique_categories
SELECT *, false AS backfilled FROM unique_categories
UNION
SELECT product_category_name, NULL, true
FROM products_stg
ANTI JOIN unique_categories USING (product_category_name)
WHERE product_category_name IS NOT NULL
