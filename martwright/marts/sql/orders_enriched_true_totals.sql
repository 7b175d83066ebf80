-- uses: orders_enriched, true_order_facts
SELECT o.* REPLACE (
    t.order_value::DOUBLE AS order_value,
    t.freight_value::DOUBLE AS freight_value,
    t.order_total_value::DOUBLE AS order_total_value,
    t.items_count AS items_count
)
FROM orders_enriched o
JOIN true_order_facts t USING (order_id)
