-- For whole numbers, (2 * a + sign(a) * b) // (2 * b) is a / b rounded half away from zero.
-- uses: sold_lines
WITH sums AS (
    SELECT category, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_unique_id) AS customers, count(*) AS items_sold,
           (100 * sum(price))::HUGEINT AS cents, count(price) AS priced,
           sum(price + freight_value)::DOUBLE AS total_gmv,
           sum(actual_us) AS us, count(actual_us) * 8640000000 AS tenth_day_us,
           sum(review_score) AS points, count(review_score) AS rated
    FROM sold_lines
    GROUP BY category
)
SELECT category, orders, customers, cents / 100 AS revenue,
       (2 * cents + sign(cents) * priced) // (2 * priced) / 100 AS avg_item_price,
       total_gmv,
       (2 * us + sign(us) * tenth_day_us) // (2 * tenth_day_us) / 10 AS avg_delivery_days,
       (200 * points + rated) // (2 * rated) / 100 AS avg_review_score,
       items_sold
FROM sums
