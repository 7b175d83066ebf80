WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS n,
           row_number() OVER (PARTITION BY order_id, order_status ORDER BY changed_at, update_id)
               AS n_with_status
    FROM (SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL)
), periods AS (
    SELECT order_id, order_status, min(n) AS start, min(changed_at) AS valid_from,
           count(*) AS updates
    FROM numbered
    GROUP BY order_id, order_status, n - n_with_status
)
SELECT order_id, row_number() OVER along AS version, order_status, valid_from,
       lead(valid_from) OVER along AS valid_to, updates
FROM periods
WINDOW along AS (PARTITION BY order_id ORDER BY start)
