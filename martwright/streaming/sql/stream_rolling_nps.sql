WITH answered AS (
    SELECT DISTINCT review_id, review_score, review_answer_timestamp AS answered_at
    FROM reviews_stg
    WHERE review_id IS NOT NULL AND answered_at IS NOT NULL AND review_score BETWEEN 1 AND 5
)
SELECT date_trunc('week', answered_at) - to_weeks(weeks_back) AS window_start,
       window_start + INTERVAL 28 DAY AS window_end, count(*) AS answers,
       count(*) FILTER (review_score >= 4) AS promoters,
       count(*) FILTER (review_score <= 2) AS detractors,
       sum(review_score) / answers AS avg_score, 100 * (promoters - detractors) / answers AS nps
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM answered)
GROUP BY window_start
