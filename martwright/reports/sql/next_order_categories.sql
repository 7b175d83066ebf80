-- uses: numbered_purchases, order_categories
WITH bought AS (
    SELECT customer_unique_id AS person, nth, category, epoch_us(order_purchase_timestamp) AS us
    FROM numbered_purchases
    JOIN order_categories USING (order_id)
    WHERE day IS NOT NULL
), steps AS (
    SELECT a.category AS first_category, b.category AS next_category, b.us - a.us AS us,
           count(DISTINCT person) OVER (PARTITION BY a.category) AS starters
    FROM bought a
    JOIN bought b USING (person)
    WHERE a.nth = 1 AND b.nth = 2
)
SELECT first_category, next_category, count(*) AS customers,
       100 * customers / starters AS share_pct,
       sum(us) / 1e6 / (86400 * customers) AS avg_days_between
FROM steps
GROUP BY first_category, next_category, starters
