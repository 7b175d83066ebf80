SELECT DISTINCT order_id, order_delivered_customer_date AS delivered_at, review_id, review_score,
       review_answer_timestamp AS answered_at,
       epoch_us(answered_at - delivered_at) / 1e6 / 3600 AS hours_after_delivery
FROM order_updates
JOIN reviews_stg USING (order_id)
WHERE order_status = 'delivered' AND delivered_at > order_estimated_delivery_date
  AND review_id IS NOT NULL AND review_score IN (1, 2)
  AND answered_at BETWEEN delivered_at - INTERVAL 14 DAY AND delivered_at + INTERVAL 14 DAY
