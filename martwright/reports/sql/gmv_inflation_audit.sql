-- uses: delivered_orders, true_order_facts, unique_payments, unique_reviews
WITH multiplied AS (
    SELECT order_id FROM unique_payments GROUP BY ALL HAVING count(*) > 1
    UNION
    SELECT order_id FROM unique_reviews GROUP BY ALL HAVING count(*) > 1
), months AS (
    SELECT d.month, count(*) AS orders,
           count(*) FILTER (order_id IN (FROM multiplied)) AS multiplied_orders,
           sum(d.order_total_value) AS reported, sum(t.order_total_value) AS actual
    FROM delivered_orders d
    JOIN true_order_facts t USING (order_id)
    GROUP BY d.month
)
SELECT month, orders, multiplied_orders, reported::DOUBLE AS reported_gmv,
       actual::DOUBLE AS true_gmv, (reported - actual)::DOUBLE AS overstated_gmv,
       (100 * (reported - actual))::DOUBLE / nullif(true_gmv, 0) AS overstated_pct
FROM months
