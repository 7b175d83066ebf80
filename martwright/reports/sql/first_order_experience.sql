-- uses: numbered_purchases
SELECT a.order_delivered_customer_date > a.order_estimated_delivery_date AS late_delivery,
       a.review_score, count(*) AS customers, count(b.day) AS repeat_customers,
       100 * repeat_customers / customers AS repeat_rate_pct
FROM numbered_purchases a
LEFT JOIN numbered_purchases b
    ON b.customer_unique_id = a.customer_unique_id AND b.nth = 2 AND b.day <= a.day + 180
WHERE a.nth = 1 AND a.day + 180 <= (SELECT max(day) FROM numbered_purchases)
GROUP BY late_delivery, a.review_score
