-- For whole numbers, (2 * a + sign(a) * b) // (2 * b) is a / b rounded half away from zero.
-- uses: delivered_orders
WITH sums AS (
    SELECT month, count(*) AS n, sum(review_score) AS points,
           count(*) FILTER (review_score IN (4, 5)) AS promoters,
           count(*) FILTER (review_score = 3) AS passives,
           count(*) FILTER (review_score IN (1, 2)) AS detractors,
           promoters - detractors AS net,
           count(*) FILTER (on_time) AS n_on_time,
           sum(review_score) FILTER (on_time) AS points_on_time,
           count(*) FILTER (NOT on_time) AS n_delayed,
           sum(review_score) FILTER (NOT on_time) AS points_delayed
    FROM delivered_orders
    WHERE review_score IS NOT NULL
    GROUP BY month
)
SELECT month, n AS reviews_total, (200 * points + n) // (2 * n) / 100 AS avg_score,
       promoters, passives, detractors,
       (2000 * net + sign(net) * n) // (2 * n) / 10 AS nps,
       (200 * points_on_time + n_on_time) // (2 * n_on_time) / 100 AS avg_score_on_time,
       (200 * points_delayed + n_delayed) // (2 * n_delayed) / 100 AS avg_score_delayed
FROM sums
