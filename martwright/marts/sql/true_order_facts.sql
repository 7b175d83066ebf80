-- Every order with its true amounts as exact decimals.
-- uses: order_facts, unique_items
SELECT o.* EXCLUDE (order_value, freight_value, order_total_value, items_count),
       t.order_value, t.freight_value, t.order_total_value, coalesce(t.items, 0) AS items_count
FROM order_facts o
LEFT JOIN (
    SELECT order_id, sum(price) AS order_value, sum(freight_value) AS freight_value,
           sum(price + freight_value) AS order_total_value, count(*) AS items
    FROM unique_items
    GROUP BY order_id
) t USING (order_id)
