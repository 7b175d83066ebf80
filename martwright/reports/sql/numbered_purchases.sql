-- Each person's delivered orders, numbered by time.
-- uses: delivered_orders
SELECT *, order_purchase_timestamp::DATE AS day,
       row_number() OVER (
           PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp NULLS LAST, order_id
       ) AS nth,
       count(*) OVER (PARTITION BY customer_unique_id) AS total_orders
FROM delivered_orders
WHERE customer_unique_id IS NOT NULL
