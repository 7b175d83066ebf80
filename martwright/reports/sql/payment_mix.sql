-- uses: unique_payments, delivered_orders
SELECT month, p.payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       sum(payment_value)::DOUBLE AS paid,
       (100 * sum(payment_value))::DOUBLE
           / nullif(sum(sum(payment_value)) OVER (PARTITION BY month), 0)::DOUBLE AS paid_pct,
       sum(p.payment_installments) / count(p.payment_installments) AS avg_installments
FROM unique_payments p
JOIN delivered_orders USING (order_id)
GROUP BY month, p.payment_type
