-- Everyone's scores and segment now (days_back 0) and as they were 90 days earlier.
-- uses: delivered_orders
WITH dated AS (
    SELECT *, order_purchase_timestamp::DATE AS day, max(day) OVER () - day AS age
    FROM delivered_orders
), taken AS (
    SELECT *, max(day) OVER (PARTITION BY days_back) - day AS days_since
    FROM (SELECT *, unnest([0, 90]) AS days_back FROM dated)
    WHERE days_back = 0 OR age >= days_back
), persons AS (
    SELECT days_back, customer_unique_id AS person, min(days_since) AS recency,
           count(*) AS frequency, sum(order_total_value) AS monetary
    FROM taken
    WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL
), quintiles AS (
    SELECT *,
           ntile(5) OVER (PARTITION BY days_back ORDER BY recency DESC NULLS FIRST, person) AS r,
           ntile(5) OVER (PARTITION BY days_back ORDER BY frequency, person) AS f,
           ntile(5) OVER (PARTITION BY days_back ORDER BY monetary NULLS LAST, person) AS m
    FROM persons
)
SELECT *,
       CASE WHEN least(r, f, m) >= 4 THEN 'Champions'
            WHEN least(r, f, m) >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 OR (r = 3 AND f <= 2) THEN 'New & Recent'
            WHEN r = 3 THEN 'Potential Loyalists'
            WHEN greatest(f, m) >= 3 THEN 'At Risk'
            ELSE 'Lost' END AS segment
FROM quintiles
