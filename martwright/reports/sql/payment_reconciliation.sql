-- uses: unique_orders, unique_items, unique_payments
SELECT order_id, order_status, due::DOUBLE AS billed, received::DOUBLE AS paid,
       (received - due)::DOUBLE AS difference,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN due IS NULL THEN 'no_items'
            WHEN received IS NULL THEN 'no_payment'
            WHEN received - due > 0.01 THEN 'overpaid'
            WHEN received - due < -0.01 THEN 'underpaid' END AS finding
FROM unique_orders o
FULL JOIN (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due
    FROM unique_items
    GROUP BY ALL
) USING (order_id)
FULL JOIN (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS received FROM unique_payments GROUP BY ALL
) USING (order_id)
WHERE finding IS NOT NULL
