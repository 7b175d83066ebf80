-- Every order with its reported amounts as exact decimals: joined first, summed afterwards.
-- uses: unique_orders, unique_customers, unique_items, unique_payments, unique_reviews
WITH children AS (
    SELECT order_id,
           sum(price) AS order_value,
           sum(freight_value) AS freight_value,
           sum(price + freight_value) AS order_total_value,
           count(order_item_id) AS items_count,
           max(payment_type) AS payment_type,
           max(payment_installments) AS payment_installments,
           max(review_score) FILTER (review_score BETWEEN 1 AND 5) AS review_score,
           max(review_creation_date) AS review_date
    FROM unique_orders
    LEFT JOIN unique_items USING (order_id)
    LEFT JOIN unique_payments USING (order_id)
    LEFT JOIN unique_reviews USING (order_id)
    GROUP BY order_id
)
SELECT *,
       date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS month,
       epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS actual_us,
       epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp) AS promised_us,
       actual_us / 1e6 / 86400 AS delivery_days_actual,
       promised_us / 1e6 / 86400 AS delivery_days_estimated,
       coalesce(actual_us <= promised_us, false) AS on_time
FROM unique_orders
JOIN children USING (order_id)
LEFT JOIN unique_customers USING (customer_id)
