-- uses: upsert_orders, unique_orders, unique_items, unique_payments, unique_reviews
WITH changed AS (
    FROM upsert_orders WHERE merge_action <> 'unchanged'
), touched(day) AS (
    SELECT order_purchase_timestamp::DATE FROM changed
    UNION
    SELECT order_purchase_timestamp::DATE FROM unique_orders SEMI JOIN changed USING (order_id)
), mart AS (
    SELECT order_purchase_timestamp::DATE AS date, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS active_customers,
           sum(price + freight_value)::DOUBLE AS gmv,
           gmv / count(DISTINCT order_id) FILTER (price + freight_value IS NOT NULL)
               AS avg_order_value,
           sum(price)::DOUBLE AS revenue, sum(freight_value)::DOUBLE AS freight_revenue
    FROM upsert_orders
    LEFT JOIN unique_items USING (order_id)
    LEFT JOIN unique_payments USING (order_id)
    LEFT JOIN unique_reviews USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY date
)
SELECT *, EXISTS (FROM touched WHERE day IS NOT DISTINCT FROM date) AS refreshed FROM mart
