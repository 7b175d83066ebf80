-- uses: numbered_purchases
WITH persons AS (
    SELECT min(day) FILTER (nth = 2) AS second,
           coalesce(second, (SELECT max(day) FROM numbered_purchases)) - min(day) AS days
    FROM numbered_purchases
    WHERE day IS NOT NULL
    GROUP BY customer_unique_id
), life_table AS (
    SELECT days, (sum(count(*)) OVER (ORDER BY days DESC))::BIGINT AS at_risk,
           count(second) AS returned, count(*) - count(second) AS censored
    FROM persons
    GROUP BY days
)
SELECT *,
       list_reduce(list(1 - returned / at_risk ORDER BY days) OVER (ORDER BY days),
                   lambda a, b: a * b) AS not_returned_share
FROM life_table
