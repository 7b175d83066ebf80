-- uses: rfm_segments, unique_customers
WITH sends AS (
    SELECT DISTINCT ON (campaign, customer_unique_id) *
    FROM campaign_sends
    WHERE COLUMNS(*) IS NOT NULL AND arm IN ('treatment', 'control')
    ORDER BY sent_at, send_id
), bought AS (
    SELECT customer_unique_id AS buyer, order_purchase_timestamp AS bought_at, order_total_value
    FROM (SELECT DISTINCT ON (order_no) * FROM followup_orders ORDER BY ALL NULLS LAST)
    JOIN unique_customers USING (customer_id)
    WHERE order_status = 'delivered' AND order_no IS NOT NULL
), persons AS (
    SELECT campaign, customer_unique_id, arm = 'treatment' AS treated, count(buyer) AS orders,
           coalesce(sum(order_total_value), 0) AS spend
    FROM sends
    LEFT JOIN bought ON buyer = customer_unique_id
        AND bought_at >= sent_at AND bought_at < sent_at + INTERVAL 30 DAYS
    GROUP BY ALL
), grouped AS (
    SELECT campaign, treated, orders, spend, unnest([coalesce(segment, 'Unknown'), 'All']) AS segment
    FROM persons
    LEFT JOIN rfm_segments USING (customer_unique_id)
), arms AS (
    SELECT campaign, segment, treated, count(*) AS n, avg(orders) AS orders, avg(spend) AS spend,
           var_samp(orders) / n AS orders_noise, var_samp(spend) / n AS spend_noise
    FROM grouped
    GROUP BY campaign, segment, treated
)
SELECT campaign, segment,
       coalesce(t.n, 0) AS treatment_persons, coalesce(c.n, 0) AS control_persons,
       t.orders AS treatment_orders, c.orders AS control_orders, t.orders - c.orders AS orders_lift,
       orders_lift - 1.96 * sqrt(t.orders_noise + c.orders_noise) AS orders_low,
       orders_lift + 1.96 * sqrt(t.orders_noise + c.orders_noise) AS orders_high,
       t.spend AS treatment_spend, c.spend AS control_spend, t.spend - c.spend AS spend_lift,
       spend_lift - 1.96 * sqrt(t.spend_noise + c.spend_noise) AS spend_low,
       spend_lift + 1.96 * sqrt(t.spend_noise + c.spend_noise) AS spend_high
FROM (FROM arms WHERE treated) t
FULL JOIN (FROM arms WHERE NOT treated) c USING (campaign, segment)
