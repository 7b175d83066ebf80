-- uses: order_facts
SELECT order_id, customer_id, customer_unique_id, customer_city, customer_state, order_status,
       order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
       delivery_days_actual, delivery_days_estimated,
       order_value::DOUBLE AS order_value, freight_value::DOUBLE AS freight_value,
       order_total_value::DOUBLE AS order_total_value, items_count,
       payment_type, payment_installments, review_score, review_date
FROM order_facts
