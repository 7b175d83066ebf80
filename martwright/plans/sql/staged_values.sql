-- Every staged value as text, with its table, its column and its row's first value.
WITH cells AS (
    FROM (SELECT 'orders_stg' AS t, order_id AS id, COLUMNS(*)::VARCHAR FROM orders_stg)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL
    FROM (SELECT 'order_items_stg' AS t, order_id AS id, COLUMNS(*)::VARCHAR FROM order_items_stg)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL
    FROM (SELECT 'payments_stg' AS t, order_id AS id, COLUMNS(*)::VARCHAR FROM payments_stg)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL
    FROM (SELECT 'reviews_stg' AS t, review_id AS id, COLUMNS(*)::VARCHAR FROM reviews_stg)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL
    FROM (SELECT 'customers_stg' AS t, customer_id AS id, COLUMNS(*)::VARCHAR FROM customers_stg)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL
    FROM (SELECT 'sellers_stg' AS t, seller_id AS id, COLUMNS(*)::VARCHAR FROM sellers_stg)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL
    FROM (SELECT 'products_stg' AS t, product_id AS id, COLUMNS(*)::VARCHAR FROM products_stg)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL
    FROM (SELECT 'categories_stg' AS t, product_category_name AS id, * FROM categories_stg)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
    UNION ALL
    FROM (SELECT 'geolocation_stg' AS t, geolocation_zip_code_prefix AS id, COLUMNS(*)::VARCHAR
          FROM geolocation_stg)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, id))))
)
SELECT t AS table_name, id AS row_id, column_name, value FROM cells
