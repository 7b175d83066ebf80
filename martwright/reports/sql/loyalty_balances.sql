-- Points lapse up to the last purchase that was followed by over a year of silence.
-- uses: true_order_facts
WITH bought AS (
    SELECT customer_unique_id, order_purchase_timestamp::DATE AS day,
           greatest(floor(order_value), 0)::BIGINT AS points,
           coalesce(lead(day) OVER (PARTITION BY customer_unique_id ORDER BY day),
                    max(day) OVER ()) - day AS silence
    FROM true_order_facts
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL AND day IS NOT NULL
), cut AS (
    SELECT *, max(day) FILTER (silence > 365) OVER (PARTITION BY customer_unique_id) AS lapsed_to
    FROM bought
)
SELECT customer_unique_id, sum(points)::BIGINT AS earned,
       sum(if(day <= lapsed_to, points, 0))::BIGINT AS lapsed, earned - lapsed AS balance,
       if(balance > 0, max(day) + 365, NULL) AS valid_through
FROM cut
GROUP BY customer_unique_id
