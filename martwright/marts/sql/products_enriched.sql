-- uses: unique_products, unique_categories
SELECT * RENAME (product_category_name_english AS category_english)
FROM unique_products
LEFT JOIN unique_categories USING (product_category_name)
